-- Each account's newest scoring row by (preds_time, result_uuid).
SELECT account, result_uuid, preds_time, prediction, prediction_label, provinceid, provincename
FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY CAST(preds_time AS TIMESTAMP) DESC, result_uuid DESC) AS rn FROM score_log)
WHERE rn = 1
