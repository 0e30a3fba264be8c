-- Latest scoring row per account with current account details (unknown accounts kept).
SELECT l.account, l.result_uuid, l.prediction, l.prediction_label, u.uuid AS user_uuid, u.tel, u.userid, u.source,
       u.provinceid, u.provincename, u.cityname
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY CAST(preds_time AS TIMESTAMP) DESC, result_uuid DESC) AS rn FROM score_log) WHERE rn = 1) l LEFT JOIN user_info u USING (account)
