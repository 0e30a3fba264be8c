-- Augmented Dickey-Fuller statistic (constant, one lagged difference) with MacKinnon p-values.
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
d AS (SELECT cityid, gameid, pos, x, x - lag(x) OVER w AS dx, lag(x) OVER w AS xl FROM z WINDOW w AS (PARTITION BY cityid, gameid ORDER BY pos)),
r AS (SELECT cityid, gameid, pos, dx AS y, xl AS a, lag(dx) OVER (PARTITION BY cityid, gameid ORDER BY pos) AS b FROM d),
n AS (SELECT cityid, gameid, count(*) AS n FROM grid GROUP BY ALL),
s AS (SELECT cityid, gameid, count(*) AS m, sum(a) AS sa, sum(b) AS sb, sum(a * a) AS saa, sum(a * b) AS sab, sum(b * b) AS sbb,
             sum(y) AS sy, sum(a * y) AS say, sum(b * y) AS sby, sum(y * y) AS syy
      FROM r WHERE pos >= 2 GROUP BY ALL),
q AS (SELECT *,
             m * (saa * sbb - sab * sab) - sa * (sa * sbb - sab * sb) + sb * (sa * sab - saa * sb) AS det,
             sy * (saa * sbb - sab * sab) - sa * (say * sbb - sab * sby) + sb * (say * sab - saa * sby) AS dc,
             m * (say * sbb - sab * sby) - sy * (sa * sbb - sab * sb) + sb * (sa * sby - say * sb) AS d1,
             m * (saa * sby - say * sab) - sa * (sa * sby - say * sb) + sy * (sa * sab - saa * sb) AS d2
      FROM s),
t AS (SELECT cityid, gameid, m,
             CASE WHEN m >= 4 AND abs(det) > 1e-9 * (abs(m) + abs(saa) + abs(sbb)) * (abs(saa) + abs(sbb)) THEN
                  (d1 / det) / sqrt((syy - (dc / det) * sy - (d1 / det) * say - (d2 / det) * sby) / (m - 3) * (m * sbb - sb * sb) / det)
             END AS stat
      FROM q),
u AS (SELECT n.cityid, n.gameid, CAST(n.n - 2 AS INTEGER) AS n_obs, t.stat FROM n LEFT JOIN t USING (cityid, gameid))
SELECT cityid, gameid, n_obs, stat,
       CASE WHEN stat IS NULL THEN NULL WHEN stat > 2.74 THEN 1.0 WHEN stat < -18.83 THEN 0.0
            WHEN stat <= -1.61 THEN (CASE WHEN (2.1659 + 1.4412 * stat + 0.038269 * stat * stat) >= 0 THEN 1.0 - 0.5 * (((1.0 / (1.0 + 0.3275911 * (((2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2)))))) * (0.254829592 + ((1.0 / (1.0 + 0.3275911 * (((2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2)))))) * (-0.284496736 + ((1.0 / (1.0 + 0.3275911 * (((2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2)))))) * (1.421413741 + ((1.0 / (1.0 + 0.3275911 * (((2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2)))))) * (-1.453152027 + ((1.0 / (1.0 + 0.3275911 * (((2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2)))))) * 1.061405429)))) * exp(-(((2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2))) * (((2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2))))) ELSE 0.5 * (((1.0 / (1.0 + 0.3275911 * ((-(2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2)))))) * (0.254829592 + ((1.0 / (1.0 + 0.3275911 * ((-(2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2)))))) * (-0.284496736 + ((1.0 / (1.0 + 0.3275911 * ((-(2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2)))))) * (1.421413741 + ((1.0 / (1.0 + 0.3275911 * ((-(2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2)))))) * (-1.453152027 + ((1.0 / (1.0 + 0.3275911 * ((-(2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2)))))) * 1.061405429)))) * exp(-((-(2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2))) * ((-(2.1659 + 1.4412 * stat + 0.038269 * stat * stat) / sqrt(2))))) END)
            ELSE (CASE WHEN (1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) >= 0 THEN 1.0 - 0.5 * (((1.0 / (1.0 + 0.3275911 * (((1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2)))))) * (0.254829592 + ((1.0 / (1.0 + 0.3275911 * (((1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2)))))) * (-0.284496736 + ((1.0 / (1.0 + 0.3275911 * (((1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2)))))) * (1.421413741 + ((1.0 / (1.0 + 0.3275911 * (((1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2)))))) * (-1.453152027 + ((1.0 / (1.0 + 0.3275911 * (((1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2)))))) * 1.061405429)))) * exp(-(((1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2))) * (((1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2))))) ELSE 0.5 * (((1.0 / (1.0 + 0.3275911 * ((-(1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2)))))) * (0.254829592 + ((1.0 / (1.0 + 0.3275911 * ((-(1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2)))))) * (-0.284496736 + ((1.0 / (1.0 + 0.3275911 * ((-(1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2)))))) * (1.421413741 + ((1.0 / (1.0 + 0.3275911 * ((-(1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2)))))) * (-1.453152027 + ((1.0 / (1.0 + 0.3275911 * ((-(1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2)))))) * 1.061405429)))) * exp(-((-(1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2))) * ((-(1.7339 + 0.93202 * stat - 0.12745 * stat * stat - 0.010368 * stat * stat * stat) / sqrt(2))))) END) END AS p_value
FROM u
