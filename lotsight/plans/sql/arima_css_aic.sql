-- CSS, log-likelihood and AIC of ARIMA(1,1,1) with fixed coefficients.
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
         FROM cities c CROSS JOIN pd LEFT JOIN tot t ON t.cityid = c.cityid AND t.gameid = pd.gameid AND t.draw = pd.draw),y AS (SELECT cityid, gameid, pos, x, x - lag(x) OVER (PARTITION BY cityid, gameid ORDER BY pos) AS y
      FROM (SELECT cityid, gameid, pos, coalesce(total, 0.0) AS x FROM grid)),
yy AS (SELECT cityid, gameid, pos, x, coalesce(y, 0.0) AS y, coalesce(lag(y) OVER (PARTITION BY cityid, gameid ORDER BY pos), 0.0) AS yprev FROM y),
rec AS (SELECT cityid, gameid, pos, x, y, 0.0::DOUBLE AS e FROM yy WHERE pos = 0
        UNION ALL
        SELECT n.cityid, n.gameid, n.pos, n.x, n.y, n.y - 0.5 * n.yprev - 0.3 * r.e
        FROM rec r JOIN yy n ON n.cityid = r.cityid AND n.gameid = r.gameid AND n.pos = r.pos + 1),
s AS (SELECT cityid, gameid, sum(CASE WHEN pos >= 2 THEN e * e ELSE 0 END) AS css, count(*) - 1 AS m FROM rec GROUP BY cityid, gameid)
SELECT cityid, gameid, css,
       CASE WHEN css > 0 THEN -(m / 2.0) * ln(2 * pi() * css / m) - css / (2 * css / m) END AS loglik,
       CASE WHEN css > 0 THEN -2 * (-(m / 2.0) * ln(2 * pi() * css / m) - css / (2 * css / m)) + 4 END AS aic
FROM s
