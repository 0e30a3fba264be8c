-- Daily province report for 2026-06-30: level counts and alerts, zero-filled for every province.
WITH s AS (SELECT *, regexp_replace(provincename, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS prov FROM (SELECT *, CAST(sum(CASE WHEN prediction_label = 3 THEN 1 ELSE 0 END) OVER (PARTITION BY account, grp ORDER BY ts, result_uuid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS status FROM (SELECT *, CAST(preds_time AS TIMESTAMP) AS ts, sum(CASE WHEN prediction_label = 3 THEN 0 ELSE 1 END) OVER (PARTITION BY account ORDER BY CAST(preds_time AS TIMESTAMP), result_uuid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM score_log)))
SELECT md5(concat_ws(chr(1), '2026-06-30', coalesce(prov, chr(0)))) AS uuid, DATE '2026-06-30' AS run_date,
       arg_min(provinceid, result_uuid) FILTER (WHERE provinceid IS NOT NULL) AS provinceid, prov AS provincename,
       count(*) FILTER (WHERE substr(preds_time, 1, 10) = '2026-06-30' AND prediction = '正常') AS normalnum,
       count(*) FILTER (WHERE substr(preds_time, 1, 10) = '2026-06-30' AND prediction = '轻度沉迷') AS mildlynum,
       count(*) FILTER (WHERE substr(preds_time, 1, 10) = '2026-06-30' AND prediction = '中度沉迷') AS moderatenum,
       count(*) FILTER (WHERE substr(preds_time, 1, 10) = '2026-06-30' AND prediction = '重度沉迷') AS heavynum,
       count(*) FILTER (WHERE substr(preds_time, 1, 10) = '2026-06-30' AND status > 2) AS alertnum
FROM s GROUP BY prov
