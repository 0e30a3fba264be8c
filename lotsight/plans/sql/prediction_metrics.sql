-- Accuracy, mean recall, their harmonic mean and macro F1 of latest scores vs labels.
WITH p AS (SELECT t.label AS y, CAST(l.prediction_label AS INTEGER) AS f
           FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY CAST(preds_time AS TIMESTAMP) DESC, result_uuid DESC) AS rn FROM score_log) WHERE rn = 1) l JOIN risk_train t USING (account)),
cls AS (SELECT CAST(r AS INTEGER) AS c FROM range(0, 4) t(r)),
per AS (SELECT c, count(*) FILTER (WHERE y = c) AS a, count(*) FILTER (WHERE f = c) AS pr,
               count(*) FILTER (WHERE y = c AND f = c) AS tp FROM cls, p GROUP BY c),
m AS (SELECT (SELECT count(*) FROM p) AS n, (SELECT count(*) FILTER (WHERE y = f) FROM p) AS correct,
             avg(tp / a) FILTER (WHERE a > 0) AS mean_recall,
             avg(CASE WHEN (CASE WHEN pr > 0 THEN tp / pr ELSE 0 END) + (CASE WHEN a > 0 THEN tp / a ELSE 0 END) > 0
                      THEN 2 * (CASE WHEN pr > 0 THEN tp / pr ELSE 0 END) * (CASE WHEN a > 0 THEN tp / a ELSE 0 END)
                           / ((CASE WHEN pr > 0 THEN tp / pr ELSE 0 END) + (CASE WHEN a > 0 THEN tp / a ELSE 0 END))
                      ELSE 0 END) FILTER (WHERE a > 0 OR pr > 0) AS macro_f1
      FROM per)
SELECT n, CASE WHEN n > 0 THEN correct / n END AS accuracy, CASE WHEN n > 0 THEN mean_recall END AS mean_recall,
       CASE WHEN n > 0 THEN CASE WHEN correct / n + mean_recall > 0 THEN 2 * (correct / n) * mean_recall / (correct / n + mean_recall) ELSE 0 END END AS accuracy_recall_hmean,
       CASE WHEN n > 0 THEN macro_f1 END AS macro_f1
FROM m
