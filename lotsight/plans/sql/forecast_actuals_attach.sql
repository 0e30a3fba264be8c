-- Actual sales of each logged forecast's draw or ISO week (0 when none).
WITH r AS (SELECT DISTINCT * FROM draw_sales WHERE cityid IS NOT NULL AND drawsaleamount IS NOT NULL),
bd AS (SELECT cityid, gameid, TRY_CAST(regexp_replace(saledrawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS INTEGER) AS k,
              CAST(sum(drawsaleamount) AS DOUBLE) AS a FROM r GROUP BY ALL),
bw AS (SELECT cityid, gameid, CAST(isoyear(saletime) * 1000 + week(saletime) AS INTEGER) AS k,
              CAST(sum(drawsaleamount) AS DOUBLE) AS a FROM r GROUP BY ALL)
SELECT l.uuid,
       CASE WHEN l.period = 'draw' THEN coalesce(bd.a, 0.0) WHEN l.period = 'week' THEN coalesce(bw.a, 0.0) END AS actual_amount
FROM forecast_log l
LEFT JOIN bd ON l.period = 'draw' AND bd.cityid = l.cityid AND bd.gameid = l.gameid AND bd.k = l.lotterynum
LEFT JOIN bw ON l.period = 'week' AND bw.cityid = l.cityid AND bw.gameid = l.gameid AND bw.k = l.lotterynum
