-- Least-squares AR(2) with intercept per series via the normal equations.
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
         FROM cities c CROSS JOIN pd LEFT JOIN tot t ON t.cityid = c.cityid AND t.gameid = pd.gameid AND t.draw = pd.draw),
z AS (SELECT cityid, gameid, pos, coalesce(total, 0.0) AS x FROM grid),
l AS (SELECT cityid, gameid, pos, x, lag(x, 1) OVER w AS a, lag(x, 2) OVER w AS b, count(*) OVER (PARTITION BY cityid, gameid) AS n
      FROM z WINDOW w AS (PARTITION BY cityid, gameid ORDER BY pos)),
s AS (SELECT cityid, gameid, any_value(n) AS n, count(*) AS m, sum(a) AS sa, sum(b) AS sb, sum(a * a) AS saa, sum(a * b) AS sab,
             sum(b * b) AS sbb, sum(x) AS sy, sum(a * x) AS say, sum(b * x) AS sby
      FROM l WHERE pos >= 2 GROUP BY cityid, gameid),
d AS (SELECT *,
             m * (saa * sbb - sab * sab) - sa * (sa * sbb - sab * sb) + sb * (sa * sab - saa * sb) AS det,
             sy * (saa * sbb - sab * sab) - sa * (say * sbb - sab * sby) + sb * (say * sab - saa * sby) AS dc,
             m * (say * sbb - sab * sby) - sy * (sa * sbb - sab * sb) + sb * (sa * sby - say * sb) AS d1,
             m * (saa * sby - say * sab) - sa * (sa * sby - say * sb) + sy * (sa * sab - saa * sb) AS d2
      FROM s),
fit AS (SELECT cityid, gameid, CAST(n - 2 AS INTEGER) AS n_obs,
               CASE WHEN n - 2 >= 3 AND abs(det) > 1e-9 * (abs(m) + abs(saa) + abs(sbb)) * (abs(saa) + abs(sbb)) THEN dc / det END AS intercept,
               CASE WHEN n - 2 >= 3 AND abs(det) > 1e-9 * (abs(m) + abs(saa) + abs(sbb)) * (abs(saa) + abs(sbb)) THEN d1 / det END AS phi1,
               CASE WHEN n - 2 >= 3 AND abs(det) > 1e-9 * (abs(m) + abs(saa) + abs(sbb)) * (abs(saa) + abs(sbb)) THEN d2 / det END AS phi2
        FROM d)
SELECT cityid, gameid, intercept, phi1, phi2, n_obs FROM fit
