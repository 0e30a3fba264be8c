-- Levels and alerts of every day for every province ever seen, over the whole log.
WITH s AS (
    SELECT *, CAST(substr(preds_time, 1, 10) AS DATE) AS run_date,
           regexp_replace(provincename, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS province,
           sum(CASE WHEN prediction_label = 3 THEN 0 ELSE 1 END) OVER (PARTITION BY account ORDER BY preds_time, result_uuid ROWS UNBOUNDED PRECEDING) AS run
    FROM score_log
),
t AS (
    SELECT *, CASE WHEN prediction_label = 3
                   THEN sum(CASE WHEN prediction_label = 3 THEN 1 ELSE 0 END) OVER (PARTITION BY account, run ORDER BY preds_time, result_uuid ROWS UNBOUNDED PRECEDING)
                   ELSE 0 END AS status
    FROM s
),
p AS (SELECT province, arg_min(provinceid, result_uuid) FILTER (WHERE provinceid IS NOT NULL) AS provinceid FROM t GROUP BY province)
SELECT d.run_date, p.provinceid, p.province AS provincename,
       count(*) FILTER (WHERE prediction = '正常') AS normalnum,
       count(*) FILTER (WHERE prediction = '轻度沉迷') AS mildlynum,
       count(*) FILTER (WHERE prediction = '中度沉迷') AS moderatenum,
       count(*) FILTER (WHERE prediction = '重度沉迷') AS heavynum,
       count(*) FILTER (WHERE status > 2) AS alertnum
FROM (SELECT DISTINCT run_date FROM t) d CROSS JOIN p
LEFT JOIN t ON t.run_date = d.run_date AND t.province IS NOT DISTINCT FROM p.province
GROUP BY ALL
