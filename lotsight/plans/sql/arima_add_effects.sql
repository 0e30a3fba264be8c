-- Series rebuilt from ARIMA(1,1,1) residuals: the zero-panel values.
WITH sd AS (SELECT DISTINCT *, TRY_CAST(regexp_replace(saledrawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS INTEGER) AS draw FROM draw_sales),
rng AS (SELECT gameid, min(draw) AS lo, max(draw) AS hi FROM sd WHERE gameid IN ('10001', '10003') GROUP BY gameid),
ordall AS (SELECT DISTINCT gameid, draw FROM (SELECT gameid, TRY_CAST(regexp_replace(drawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS INTEGER) AS draw FROM draw_calendar
                                     UNION SELECT gameid, draw FROM sd) WHERE draw IS NOT NULL),
pd AS (SELECT o.gameid, o.draw, CAST(row_number() OVER (PARTITION BY o.gameid ORDER BY o.draw) - 1 AS INTEGER) AS pos
       FROM ordall o JOIN rng r ON r.gameid = o.gameid AND o.draw BETWEEN r.lo AND r.hi),
cities AS (SELECT DISTINCT cityid FROM draw_sales WHERE cityid IS NOT NULL),
tot AS (SELECT cityid, gameid, draw, CAST(sum(drawsaleamount) AS DOUBLE) AS total FROM sd
        WHERE cityid IS NOT NULL AND draw IS NOT NULL GROUP BY ALL),
grid AS (SELECT c.cityid, pd.gameid, pd.pos, CAST(pd.draw AS VARCHAR) AS drawnumber, t.total
         FROM cities c CROSS JOIN pd LEFT JOIN tot t ON t.cityid = c.cityid AND t.gameid = pd.gameid AND t.draw = pd.draw)
SELECT cityid, gameid, pos, coalesce(total, 0.0) AS value FROM grid
