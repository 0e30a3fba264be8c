-- Mean report amount per city and game, falling back to the city's mean report.
WITH r AS (SELECT DISTINCT * FROM draw_sales WHERE cityid IS NOT NULL AND drawsaleamount IS NOT NULL),
cities AS (SELECT DISTINCT cityid FROM draw_sales WHERE cityid IS NOT NULL),
games AS (SELECT DISTINCT gameid FROM draw_sales WHERE gameid IS NOT NULL),
g AS (SELECT cityid, gameid, avg(CAST(drawsaleamount AS DOUBLE)) AS game_mean FROM r GROUP BY ALL),
c AS (SELECT cityid, avg(CAST(drawsaleamount AS DOUBLE)) AS city_mean FROM r GROUP BY ALL)
SELECT k.cityid, k.gameid, g.game_mean, c.city_mean, coalesce(g.game_mean, c.city_mean) AS mean_amount
FROM (SELECT * FROM cities, games) k
LEFT JOIN g USING (cityid, gameid) LEFT JOIN c USING (cityid)
