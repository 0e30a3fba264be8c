-- Right-closed risk band of each behaviour measure per user_index row.
SELECT account,
  CAST(CASE WHEN avgdailyvisit IS NULL OR (CAST(avgdailyvisit AS VARCHAR) ILIKE '%nan%') THEN NULL WHEN avgdailyvisit <= 2.1 THEN 0 WHEN avgdailyvisit <= 2.2 THEN 1 WHEN avgdailyvisit <= 2.3 THEN 2 ELSE 3 END AS INTEGER) AS avgdailyvisit_band,
  CAST(CASE WHEN avgdailyvisittime IS NULL OR (CAST(avgdailyvisittime AS VARCHAR) ILIKE '%nan%') THEN NULL WHEN avgdailyvisittime <= 400 THEN 0 WHEN avgdailyvisittime <= 450 THEN 1 WHEN avgdailyvisittime <= 500 THEN 2 ELSE 3 END AS INTEGER) AS avgdailyvisittime_band,
  CAST(CASE WHEN ratioofvisitwith3page IS NULL OR (CAST(ratioofvisitwith3page AS VARCHAR) ILIKE '%nan%') THEN NULL WHEN ratioofvisitwith3page <= 0.13 THEN 0 WHEN ratioofvisitwith3page <= 0.17 THEN 1 WHEN ratioofvisitwith3page <= 0.21 THEN 2 ELSE 3 END AS INTEGER) AS ratioofvisitwith3page_band,
  CAST(CASE WHEN avgdailyvisitsatworktime IS NULL OR (CAST(avgdailyvisitsatworktime AS VARCHAR) ILIKE '%nan%') THEN NULL WHEN avgdailyvisitsatworktime <= 0.09 THEN 0 WHEN avgdailyvisitsatworktime <= 0.12 THEN 1 WHEN avgdailyvisitsatworktime <= 0.15 THEN 2 ELSE 3 END AS INTEGER) AS avgdailyvisitsatworktime_band,
  CAST(CASE WHEN avgdailyvisitsatofftime IS NULL OR (CAST(avgdailyvisitsatofftime AS VARCHAR) ILIKE '%nan%') THEN NULL WHEN avgdailyvisitsatofftime <= 0.27 THEN 0 WHEN avgdailyvisitsatofftime <= 0.31 THEN 1 WHEN avgdailyvisitsatofftime <= 0.37 THEN 2 ELSE 3 END AS INTEGER) AS avgdailyvisitsatofftime_band,
  CAST(CASE WHEN avgdailymoney IS NULL OR (CAST(avgdailymoney AS VARCHAR) ILIKE '%nan%') THEN NULL WHEN avgdailymoney <= 2300 THEN 0 WHEN avgdailymoney <= 2900 THEN 1 WHEN avgdailymoney <= 3400 THEN 2 ELSE 3 END AS INTEGER) AS avgdailymoney_band,
  CAST(CASE WHEN avgweekvisitsatofftime IS NULL OR (CAST(avgweekvisitsatofftime AS VARCHAR) ILIKE '%nan%') THEN NULL WHEN avgweekvisitsatofftime <= 1.4 THEN 0 WHEN avgweekvisitsatofftime <= 1.7 THEN 1 WHEN avgweekvisitsatofftime <= 2 THEN 2 ELSE 3 END AS INTEGER) AS avgweekvisitsatofftime_band,
  CAST(CASE WHEN maxdailymoney IS NULL OR (CAST(maxdailymoney AS VARCHAR) ILIKE '%nan%') THEN NULL WHEN maxdailymoney <= 12000 THEN 0 WHEN maxdailymoney <= 16000 THEN 1 WHEN maxdailymoney <= 20000 THEN 2 ELSE 3 END AS INTEGER) AS maxdailymoney_band,
  CAST(CASE WHEN avgbetmultiple IS NULL OR (CAST(avgbetmultiple AS VARCHAR) ILIKE '%nan%') THEN NULL WHEN avgbetmultiple <= 32 THEN 0 WHEN avgbetmultiple <= 37 THEN 1 WHEN avgbetmultiple <= 40 THEN 2 ELSE 3 END AS INTEGER) AS avgbetmultiple_band,
  CAST(CASE WHEN maxbetmultiple IS NULL OR (CAST(maxbetmultiple AS VARCHAR) ILIKE '%nan%') THEN NULL WHEN maxbetmultiple <= 98 THEN 0 WHEN maxbetmultiple <= 99 THEN 1 WHEN maxbetmultiple <= 99 THEN 2 ELSE 3 END AS INTEGER) AS maxbetmultiple_band,
  CAST(CASE WHEN avgweekbuycount IS NULL OR (CAST(avgweekbuycount AS VARCHAR) ILIKE '%nan%') THEN NULL WHEN avgweekbuycount <= 7.8 THEN 0 WHEN avgweekbuycount <= 13 THEN 1 WHEN avgweekbuycount <= 14.5 THEN 2 ELSE 3 END AS INTEGER) AS avgweekbuycount_band
FROM user_index
