-- Accounts per day whose heavy streak exceeds two, with that day's newest province.
WITH s AS (SELECT *, CAST(sum(CASE WHEN prediction_label = 3 THEN 1 ELSE 0 END) OVER (PARTITION BY account, grp ORDER BY ts, result_uuid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS status FROM (SELECT *, CAST(preds_time AS TIMESTAMP) AS ts, sum(CASE WHEN prediction_label = 3 THEN 0 ELSE 1 END) OVER (PARTITION BY account ORDER BY CAST(preds_time AS TIMESTAMP), result_uuid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM score_log))
SELECT account, CAST(ts AS DATE) AS run_date, max(status) FILTER (WHERE status > 2) AS max_status,
       arg_max_null(regexp_replace(provincename, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), struct_pack(t := ts, u := result_uuid)) AS provincename
FROM s GROUP BY account, CAST(ts AS DATE)
HAVING max(status) FILTER (WHERE status > 2) IS NOT NULL
