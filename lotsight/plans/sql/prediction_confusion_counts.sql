-- Confusion counts of latest scored levels against training labels, all 16 cells.
WITH p AS (SELECT t.label, CAST(l.prediction_label AS INTEGER) AS prediction
           FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY CAST(preds_time AS TIMESTAMP) DESC, result_uuid DESC) AS rn FROM score_log) WHERE rn = 1) l JOIN risk_train t USING (account)),
cells AS (SELECT CAST(a.r AS INTEGER) AS label, CAST(b.r AS INTEGER) AS prediction FROM range(0, 4) a(r), range(0, 4) b(r))
SELECT c.label, c.prediction, count(p.label) AS n
FROM cells c LEFT JOIN p ON p.label = c.label AND p.prediction = c.prediction
GROUP BY c.label, c.prediction
