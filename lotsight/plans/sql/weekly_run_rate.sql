-- Seven times the mean daily total over the days with sales.
WITH r AS (SELECT DISTINCT * FROM draw_sales WHERE cityid IS NOT NULL AND drawsaleamount IS NOT NULL),
d AS (SELECT cityid, gameid, saletime, CAST(sum(drawsaleamount) AS DOUBLE) AS t FROM r GROUP BY ALL)
SELECT cityid, gameid, count(*) AS n_days, 7.0 * avg(t) AS run_rate FROM d GROUP BY ALL
