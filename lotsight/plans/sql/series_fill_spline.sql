-- Natural cubic spline fill: Thomas algorithm as forward and backward recursions over each series' knots.
WITH RECURSIVE sd AS (SELECT DISTINCT *, TRY_CAST(regexp_replace(saledrawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS INTEGER) AS draw FROM draw_sales),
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
k AS (SELECT cityid, gameid, pos AS x, total AS y,
             CAST(row_number() OVER (PARTITION BY cityid, gameid ORDER BY pos) - 1 AS INTEGER) AS i,
             count(*) OVER (PARTITION BY cityid, gameid) AS m
      FROM grid WHERE total IS NOT NULL),
kk AS (SELECT *, lag(x) OVER w AS xp, lag(y) OVER w AS yp, lead(x) OVER w AS xn, lead(y) OVER w AS yn
       FROM k WINDOW w AS (PARTITION BY cityid, gameid ORDER BY i)),
eq AS (SELECT cityid, gameid, i, m, (x - xp) AS a, 2.0 * ((x - xp) + (xn - x)) AS b, (xn - x) AS c,
              6.0 * ((yn - y) / (xn - x) - (y - yp) / (x - xp)) AS r
       FROM kk WHERE i >= 1 AND i <= m - 2),
fwd AS (SELECT cityid, gameid, i, m, c / b AS cp, r / b AS dp FROM eq WHERE i = 1
        UNION ALL
        SELECT e.cityid, e.gameid, e.i, e.m, e.c / (e.b - e.a * f.cp), (e.r - e.a * f.dp) / (e.b - e.a * f.cp)
        FROM fwd f JOIN eq e ON e.cityid = f.cityid AND e.gameid = f.gameid AND e.i = f.i + 1),
bwd AS (SELECT cityid, gameid, i, m, dp AS mm FROM fwd WHERE i = m - 2
        UNION ALL
        SELECT f.cityid, f.gameid, f.i, f.m, f.dp - f.cp * b.mm
        FROM bwd b JOIN fwd f ON f.cityid = b.cityid AND f.gameid = b.gameid AND f.i = b.i - 1),
km AS (SELECT k.cityid, k.gameid, k.i, k.x, k.y, k.m, coalesce(b.mm, 0.0) AS mm
       FROM k LEFT JOIN bwd b ON b.cityid = k.cityid AND b.gameid = k.gameid AND b.i = k.i),
seg AS (SELECT a.cityid, a.gameid, a.x AS x0, a.y AS y0, a.mm AS m0, b.x AS x1, b.y AS y1, b.mm AS m1
        FROM km a JOIN km b ON b.cityid = a.cityid AND b.gameid = a.gameid AND b.i = a.i + 1),
ev AS (SELECT g.cityid, g.gameid, g.pos, g.total, s.x0, s.x1, s.y0, s.y1, s.m0, s.m1,
              row_number() OVER (PARTITION BY g.cityid, g.gameid, g.pos ORDER BY s.x0) AS rn
       FROM grid g LEFT JOIN seg s ON s.cityid = g.cityid AND s.gameid = g.gameid AND g.pos >= s.x0 AND g.pos <= s.x1)
SELECT cityid, gameid, pos,
       CASE WHEN total IS NOT NULL THEN total
            WHEN x0 IS NULL THEN NULL
            ELSE m0 * power(x1 - pos, 3) / (6.0 * (x1 - x0)) + m1 * power(pos - x0, 3) / (6.0 * (x1 - x0))
                 + (y0 / (x1 - x0) - m0 * (x1 - x0) / 6.0) * (x1 - pos) + (y1 / (x1 - x0) - m1 * (x1 - x0) / 6.0) * (pos - x0)
       END AS filled
FROM ev WHERE rn = 1
