-- The eleven behaviour measures of every account, from its events.
WITH ev AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marks AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 6 HOURS THEN 1 ELSE 0 END AS opens
          FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS run FROM marks),
visits AS (SELECT user_id, min(ts) AS b, epoch_us(max(ts)) - epoch_us(min(ts)) AS us, count(*) AS n FROM runs GROUP BY user_id, run),
v AS (SELECT *, CAST(b AS DATE) AS day, date_trunc('week', b) AS week, isodow(b) <= 5 AND hour(b) >= 9 AND hour(b) < 18 AS at_work FROM visits),
visiting AS (SELECT user_id, count(*) / count(DISTINCT day) AS avgdailyvisit, sum(us) / 1e6 / count(DISTINCT day) AS avgdailyvisittime,
             count(*) FILTER (n >= 3) / count(*) AS ratioofvisitwith3page, count(*) FILTER (at_work) / count(DISTINCT day) AS avgdailyvisitsatworktime,
             count(*) FILTER (NOT at_work) / count(DISTINCT day) AS avgdailyvisitsatofftime,
             count(*) FILTER (NOT at_work) / count(DISTINCT week) AS avgweekvisitsatofftime FROM v GROUP BY user_id),
bought AS (SELECT *, CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END AS money,
           TRY_CAST(regexp_extract(props, '"k": *([0-9.]+)', 1) AS DOUBLE) AS k FROM ev WHERE event_type = 'purchase'),
days AS (SELECT user_id, CAST(ts AS DATE) AS day, sum(money) AS money FROM bought GROUP BY ALL),
spent AS (SELECT user_id, avg(money) AS avgdailymoney, max(money) AS maxdailymoney FROM days GROUP BY user_id),
bets AS (SELECT user_id, avg(k) AS avgbetmultiple, max(k) AS maxbetmultiple, count(*) / count(DISTINCT date_trunc('week', ts)) AS avgweekbuycount FROM bought GROUP BY user_id)
SELECT CAST(user_id AS VARCHAR) AS account, avgdailyvisit, avgdailyvisittime, ratioofvisitwith3page, avgdailyvisitsatworktime,
       avgdailyvisitsatofftime, avgdailymoney, avgweekvisitsatofftime, maxdailymoney, avgbetmultiple, maxbetmultiple, avgweekbuycount
FROM visiting LEFT JOIN spent USING (user_id) LEFT JOIN bets USING (user_id)
