-- KPSS statistics around a level and a trend with the fixed critical values.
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
z AS (SELECT cityid, gameid, pos + 1 AS t, coalesce(total, 0.0) AS x FROM grid),
st AS (SELECT cityid, gameid, count(*) AS n, avg(x) AS mx, regr_slope(x, t) AS b, regr_intercept(x, t) AS a FROM z GROUP BY ALL),
e AS (SELECT z.cityid, z.gameid, z.t, r.reg, st.n, CAST(floor(3 * sqrt(st.n) / 13) AS INTEGER) AS lg,
             CASE WHEN r.reg = 'c' THEN z.x - st.mx ELSE z.x - (st.a + st.b * z.t) END AS e
      FROM z JOIN st USING (cityid, gameid) CROSS JOIN (VALUES ('c'), ('ct')) r(reg)),
s AS (SELECT *, sum(e) OVER (PARTITION BY cityid, gameid, reg ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cs FROM e),
g0 AS (SELECT cityid, gameid, reg, any_value(n) AS n, any_value(lg) AS lg, sum(e * e) AS ee, sum(cs * cs) AS ss FROM s GROUP BY ALL),
ac AS (SELECT a.cityid, a.gameid, a.reg, sum((1 - k.k / (a.lg + 1.0)) * a.e * b.e) AS w
       FROM e a CROSS JOIN range(1, 30) k(k)
       JOIN e b ON b.cityid = a.cityid AND b.gameid = a.gameid AND b.reg = a.reg AND b.t = a.t - k.k
       WHERE k.k <= a.lg GROUP BY ALL),
v AS (SELECT g0.*, (ee + 2 * coalesce(ac.w, 0.0)) / n AS lrv FROM g0 LEFT JOIN ac USING (cityid, gameid, reg))
SELECT cityid, gameid, reg AS regression, lg AS lag, CASE WHEN lrv = 0 THEN NULL ELSE ss / (n * n * lrv) END AS stat,
       CASE WHEN reg = 'c' THEN 0.347 ELSE 0.119 END AS crit_10, CASE WHEN reg = 'c' THEN 0.463 ELSE 0.146 END AS crit_5,
       CASE WHEN reg = 'c' THEN 0.574 ELSE 0.176 END AS crit_2_5, CASE WHEN reg = 'c' THEN 0.739 ELSE 0.216 END AS crit_1
FROM v
