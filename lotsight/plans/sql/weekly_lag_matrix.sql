-- Each city's weekly sales of five games beside those of the two weeks before.
WITH sd AS (SELECT DISTINCT sale_id, cityid, gameid, saletime, drawsaleamount FROM draw_sales),
weeks AS (SELECT CAST(unnest(generate_series(date_trunc('week', min(saletime)), date_trunc('week', max(saletime)), INTERVAL 7 DAYS)) AS DATE) AS week FROM draw_sales),
cities AS (SELECT DISTINCT cityid FROM draw_sales WHERE cityid IS NOT NULL),
tot AS (SELECT cityid, CAST(date_trunc('week', saletime) AS DATE) AS week, gameid, CAST(sum(drawsaleamount) AS DOUBLE) AS total FROM sd GROUP BY ALL),
cells AS (SELECT c.cityid, w.week, g.gameid, coalesce(t.total, 0.0) AS total
          FROM cities c CROSS JOIN weeks w CROSS JOIN (VALUES ('10001'), ('10002'), ('10003'), ('10004'), ('10005')) g(gameid)
          LEFT JOIN tot t ON t.cityid = c.cityid AND t.week = w.week AND t.gameid = g.gameid),
lagged AS (SELECT *, lag(total, 1) OVER s AS l1, lag(total, 2) OVER s AS l2 FROM cells WINDOW s AS (PARTITION BY cityid, gameid ORDER BY week))
SELECT cityid, week AS week_start, list(total ORDER BY gameid) AS totals, flatten(list([l1, l2] ORDER BY gameid)) AS lags
FROM lagged WHERE l2 IS NOT NULL GROUP BY cityid, week
