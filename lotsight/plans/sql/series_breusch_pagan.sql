-- Breusch-Pagan test of trend residuals (chi-squared tail by a rational erfc approximation).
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
f AS (SELECT cityid, gameid, regr_slope(x, t) AS b, regr_intercept(x, t) AS a, var_pop(t) AS vt FROM z GROUP BY ALL),
e AS (SELECT z.cityid, z.gameid, z.t, (z.x - (f.a + f.b * z.t)) * (z.x - (f.a + f.b * z.t)) AS e2, f.vt FROM z JOIN f USING (cityid, gameid)),
r AS (SELECT cityid, gameid, count(*) AS n, any_value(vt) AS vt, var_pop(e2) AS ve, regr_r2(e2, t) AS r2 FROM e GROUP BY ALL),
s AS (SELECT cityid, gameid, CASE WHEN vt > 0 AND ve > 1e-12 THEN n * r2 END AS stat FROM r)
SELECT cityid, gameid, stat, CASE WHEN stat IS NOT NULL THEN least(1.0, (((1.0 / (1.0 + 0.3275911 * (sqrt(stat / 2))))) * (0.254829592 + ((1.0 / (1.0 + 0.3275911 * (sqrt(stat / 2))))) * (-0.284496736 + ((1.0 / (1.0 + 0.3275911 * (sqrt(stat / 2))))) * (1.421413741 + ((1.0 / (1.0 + 0.3275911 * (sqrt(stat / 2))))) * (-1.453152027 + ((1.0 / (1.0 + 0.3275911 * (sqrt(stat / 2))))) * 1.061405429)))) * exp(-(sqrt(stat / 2)) * (sqrt(stat / 2))))) END AS p_value FROM s
