-- Breusch-Godfrey test (two lags) of trend residuals, auxiliary fit by partialling out the trend.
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
z AS (SELECT cityid, gameid, pos AS t, coalesce(total, 0.0) AS x FROM grid),
f AS (SELECT cityid, gameid, regr_slope(x, t) AS b, regr_intercept(x, t) AS a, count(*) AS n FROM z GROUP BY ALL),
e AS (SELECT z.cityid, z.gameid, z.t, z.x - (f.a + f.b * z.t) AS e, f.n FROM z JOIN f USING (cityid, gameid)),
l AS (SELECT cityid, gameid, t, n, e, lag(e, 1) OVER w AS e1, lag(e, 2) OVER w AS e2
      FROM e WINDOW w AS (PARTITION BY cityid, gameid ORDER BY t)),
rows2 AS (SELECT * FROM l WHERE t >= 2),
p AS (SELECT cityid, gameid,
             regr_slope(e, t) AS be, regr_intercept(e, t) AS ae, regr_slope(e1, t) AS b1, regr_intercept(e1, t) AS a1,
             regr_slope(e2, t) AS b2, regr_intercept(e2, t) AS a2, avg(e) AS me, var_pop(t) AS vt
      FROM rows2 GROUP BY ALL),
r AS (SELECT q.cityid, q.gameid, q.n, q.e, q.e - p.me AS dm,
             q.e - (p.ae + p.be * q.t) AS y, q.e1 - (p.a1 + p.b1 * q.t) AS u, q.e2 - (p.a2 + p.b2 * q.t) AS v
      FROM rows2 q JOIN p USING (cityid, gameid)),
s AS (SELECT cityid, gameid, any_value(n) AS n, count(*) AS m, sum(dm * dm) AS tss, sum(y * y) AS yy,
             sum(u * u) AS uu, sum(u * v) AS uv, sum(v * v) AS vv, sum(u * y) AS uy, sum(v * y) AS vy
      FROM r GROUP BY ALL),
k AS (SELECT *, uu * vv - uv * uv AS det FROM s),
o AS (SELECT cityid, gameid, n,
             CASE WHEN m >= 5 AND tss > 0 AND abs(det) > 1e-9 * (uu + vv) * (uu + vv)
                  THEN (n - 2) * (1 - (yy - ((vv * uy - uv * vy) / det) * uy - ((uu * vy - uv * uy) / det) * vy) / tss) END AS stat
      FROM k)
SELECT cityid, gameid, stat, CASE WHEN stat IS NOT NULL THEN least(1.0, exp(-stat / 2)) END AS p_value FROM o
