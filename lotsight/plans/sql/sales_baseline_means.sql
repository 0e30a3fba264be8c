-- Gap-filling baseline per city and game: mean draw total, else the city's mean over all games.
WITH r AS (SELECT DISTINCT * FROM draw_sales
           WHERE cityid IS NOT NULL AND drawsaleamount IS NOT NULL
             AND TRY_CAST(regexp_replace(saledrawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS INTEGER) IS NOT NULL),
t AS (SELECT cityid, gameid, TRY_CAST(regexp_replace(saledrawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS INTEGER) AS draw,
             CAST(sum(drawsaleamount) AS DOUBLE) AS total FROM r GROUP BY ALL),
cities AS (SELECT DISTINCT cityid FROM draw_sales WHERE cityid IS NOT NULL),
games AS (SELECT DISTINCT gameid FROM draw_sales WHERE gameid IS NOT NULL),
g AS (SELECT cityid, gameid, avg(total) AS game_mean FROM t GROUP BY ALL),
a AS (SELECT cityid, avg(total) AS area_mean FROM t GROUP BY ALL)
SELECT k.cityid, k.gameid, g.game_mean, a.area_mean, coalesce(g.game_mean, a.area_mean) AS baseline
FROM (SELECT * FROM cities, games) k
LEFT JOIN g USING (cityid, gameid) LEFT JOIN a USING (cityid)
