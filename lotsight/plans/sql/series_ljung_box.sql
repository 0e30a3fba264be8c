-- Ljung-Box statistic over three lags (chi-squared tail by a rational erfc approximation).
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
p AS (SELECT a.cityid, a.gameid, k.k, coalesce(a.total, 0.0) AS x, coalesce(b.total, 0.0) AS y
      FROM grid a CROSS JOIN range(1, 4) k(k) JOIN grid b ON b.cityid = a.cityid AND b.gameid = a.gameid AND b.pos = a.pos - k.k),
r AS (SELECT cityid, gameid, k, CASE WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
                                    ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r FROM p GROUP BY ALL),
n AS (SELECT cityid, gameid, count(*) AS n FROM grid GROUP BY ALL),
s AS (SELECT r.cityid, r.gameid, CASE WHEN count(r.r) = 3 THEN any_value(n.n) * (any_value(n.n) + 2) * sum(r.r * r.r / (n.n - r.k)) END AS stat
      FROM r JOIN n USING (cityid, gameid) GROUP BY ALL)
SELECT cityid, gameid, stat,
       CASE WHEN stat IS NOT NULL THEN least(1.0, (((1.0 / (1.0 + 0.3275911 * (sqrt(stat / 2))))) * (0.254829592 + ((1.0 / (1.0 + 0.3275911 * (sqrt(stat / 2))))) * (-0.284496736 + ((1.0 / (1.0 + 0.3275911 * (sqrt(stat / 2))))) * (1.421413741 + ((1.0 / (1.0 + 0.3275911 * (sqrt(stat / 2))))) * (-1.453152027 + ((1.0 / (1.0 + 0.3275911 * (sqrt(stat / 2))))) * 1.061405429)))) * exp(-(sqrt(stat / 2)) * (sqrt(stat / 2)))) + sqrt(2 * stat / pi()) * exp(-stat / 2)) END AS p_value
FROM s
