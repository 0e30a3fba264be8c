-- Thirteen classifier features per account rescaled to [0, 1].
WITH r AS (SELECT * FROM risk_train WHERE age IS NOT NULL AND avgdailyvisit IS NOT NULL AND NOT (CAST(avgdailyvisit AS VARCHAR) ILIKE '%nan%') AND avgdailyvisittime IS NOT NULL AND NOT (CAST(avgdailyvisittime AS VARCHAR) ILIKE '%nan%') AND ratioofvisitwith3page IS NOT NULL AND NOT (CAST(ratioofvisitwith3page AS VARCHAR) ILIKE '%nan%') AND avgdailyvisitsatworktime IS NOT NULL AND NOT (CAST(avgdailyvisitsatworktime AS VARCHAR) ILIKE '%nan%') AND avgdailyvisitsatofftime IS NOT NULL AND NOT (CAST(avgdailyvisitsatofftime AS VARCHAR) ILIKE '%nan%') AND avgdailymoney IS NOT NULL AND NOT (CAST(avgdailymoney AS VARCHAR) ILIKE '%nan%') AND avgweekvisitsatofftime IS NOT NULL AND NOT (CAST(avgweekvisitsatofftime AS VARCHAR) ILIKE '%nan%') AND maxdailymoney IS NOT NULL AND NOT (CAST(maxdailymoney AS VARCHAR) ILIKE '%nan%') AND avgbetmultiple IS NOT NULL AND NOT (CAST(avgbetmultiple AS VARCHAR) ILIKE '%nan%') AND maxbetmultiple IS NOT NULL AND NOT (CAST(maxbetmultiple AS VARCHAR) ILIKE '%nan%') AND avgweekbuycount IS NOT NULL AND NOT (CAST(avgweekbuycount AS VARCHAR) ILIKE '%nan%')),
g AS (SELECT gender, CAST(row_number() OVER (ORDER BY n DESC, gender) - 1 AS INTEGER) AS gi
      FROM (SELECT gender, count(*) AS n FROM r GROUP BY gender)),
x AS (SELECT r.*, g.gi FROM r JOIN g USING (gender))
SELECT account, [CASE WHEN max(CAST(age AS DOUBLE)) OVER () = min(CAST(age AS DOUBLE)) OVER () THEN 0.5 ELSE (CAST(age AS DOUBLE) - min(CAST(age AS DOUBLE)) OVER ()) / (max(CAST(age AS DOUBLE)) OVER () - min(CAST(age AS DOUBLE)) OVER ()) END, CASE WHEN max(CAST(gi AS DOUBLE)) OVER () = min(CAST(gi AS DOUBLE)) OVER () THEN 0.5 ELSE (CAST(gi AS DOUBLE) - min(CAST(gi AS DOUBLE)) OVER ()) / (max(CAST(gi AS DOUBLE)) OVER () - min(CAST(gi AS DOUBLE)) OVER ()) END, CASE WHEN max(avgdailyvisit) OVER () = min(avgdailyvisit) OVER () THEN 0.5 ELSE (avgdailyvisit - min(avgdailyvisit) OVER ()) / (max(avgdailyvisit) OVER () - min(avgdailyvisit) OVER ()) END, CASE WHEN max(avgdailyvisittime) OVER () = min(avgdailyvisittime) OVER () THEN 0.5 ELSE (avgdailyvisittime - min(avgdailyvisittime) OVER ()) / (max(avgdailyvisittime) OVER () - min(avgdailyvisittime) OVER ()) END, CASE WHEN max(ratioofvisitwith3page) OVER () = min(ratioofvisitwith3page) OVER () THEN 0.5 ELSE (ratioofvisitwith3page - min(ratioofvisitwith3page) OVER ()) / (max(ratioofvisitwith3page) OVER () - min(ratioofvisitwith3page) OVER ()) END, CASE WHEN max(avgdailyvisitsatworktime) OVER () = min(avgdailyvisitsatworktime) OVER () THEN 0.5 ELSE (avgdailyvisitsatworktime - min(avgdailyvisitsatworktime) OVER ()) / (max(avgdailyvisitsatworktime) OVER () - min(avgdailyvisitsatworktime) OVER ()) END, CASE WHEN max(avgdailyvisitsatofftime) OVER () = min(avgdailyvisitsatofftime) OVER () THEN 0.5 ELSE (avgdailyvisitsatofftime - min(avgdailyvisitsatofftime) OVER ()) / (max(avgdailyvisitsatofftime) OVER () - min(avgdailyvisitsatofftime) OVER ()) END, CASE WHEN max(avgdailymoney) OVER () = min(avgdailymoney) OVER () THEN 0.5 ELSE (avgdailymoney - min(avgdailymoney) OVER ()) / (max(avgdailymoney) OVER () - min(avgdailymoney) OVER ()) END, CASE WHEN max(avgweekvisitsatofftime) OVER () = min(avgweekvisitsatofftime) OVER () THEN 0.5 ELSE (avgweekvisitsatofftime - min(avgweekvisitsatofftime) OVER ()) / (max(avgweekvisitsatofftime) OVER () - min(avgweekvisitsatofftime) OVER ()) END, CASE WHEN max(maxdailymoney) OVER () = min(maxdailymoney) OVER () THEN 0.5 ELSE (maxdailymoney - min(maxdailymoney) OVER ()) / (max(maxdailymoney) OVER () - min(maxdailymoney) OVER ()) END, CASE WHEN max(avgbetmultiple) OVER () = min(avgbetmultiple) OVER () THEN 0.5 ELSE (avgbetmultiple - min(avgbetmultiple) OVER ()) / (max(avgbetmultiple) OVER () - min(avgbetmultiple) OVER ()) END, CASE WHEN max(maxbetmultiple) OVER () = min(maxbetmultiple) OVER () THEN 0.5 ELSE (maxbetmultiple - min(maxbetmultiple) OVER ()) / (max(maxbetmultiple) OVER () - min(maxbetmultiple) OVER ()) END, CASE WHEN max(avgweekbuycount) OVER () = min(avgweekbuycount) OVER () THEN 0.5 ELSE (avgweekbuycount - min(avgweekbuycount) OVER ()) / (max(avgweekbuycount) OVER () - min(avgweekbuycount) OVER ()) END] AS features FROM x
