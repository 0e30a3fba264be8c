-- Consecutive heavy results of each account up to every scoring row.
SELECT result_uuid, account, preds_time, prediction_label, status FROM (SELECT *, CAST(sum(CASE WHEN prediction_label = 3 THEN 1 ELSE 0 END) OVER (PARTITION BY account, grp ORDER BY ts, result_uuid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS status FROM (SELECT *, CAST(preds_time AS TIMESTAMP) AS ts, sum(CASE WHEN prediction_label = 3 THEN 0 ELSE 1 END) OVER (PARTITION BY account ORDER BY CAST(preds_time AS TIMESTAMP), result_uuid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM score_log))
