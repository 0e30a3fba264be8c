-- Straight-line backtest of the last ten draws from the three draws before each.
WITH sd AS (SELECT DISTINCT *, TRY_CAST(regexp_replace(saledrawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS INTEGER) AS draw FROM draw_sales),
ord AS (SELECT gameid, draw, CAST(row_number() OVER (PARTITION BY gameid ORDER BY draw) - 1 AS INTEGER) AS pos
        FROM (SELECT gameid, TRY_CAST(regexp_replace(drawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS INTEGER) AS draw FROM draw_calendar
              UNION SELECT gameid, draw FROM sd)
        WHERE draw IS NOT NULL AND gameid IN ('10001', '10003')),
games AS (SELECT unnest(['10001', '10003']) AS gameid),
latest AS (SELECT gameid, max(draw) AS latest_draw FROM sd WHERE gameid IN ('10001', '10003') GROUP BY gameid),
lpos AS (SELECT l.gameid, (SELECT count(*) FROM ord o WHERE o.gameid = l.gameid AND o.draw < l.latest_draw) AS lp FROM latest l),
targets AS (SELECT p.gameid, o.draw AS target, o.pos AS tpos FROM lpos p JOIN ord o ON o.gameid = p.gameid AND o.pos BETWEEN p.lp - 10 AND p.lp - 1),
tot AS (SELECT cityid, gameid, draw, CAST(sum(drawsaleamount) AS DOUBLE) AS total FROM sd
        WHERE cityid IS NOT NULL AND drawsaleamount IS NOT NULL AND draw IS NOT NULL GROUP BY ALL),
gm AS (SELECT cityid, gameid, avg(total) AS game_mean FROM tot GROUP BY ALL),
am AS (SELECT cityid, avg(total) AS area_mean FROM tot GROUP BY ALL),
keys AS (SELECT c.cityid, g.gameid FROM (SELECT DISTINCT cityid FROM draw_sales WHERE cityid IS NOT NULL) c, games g),
h AS (SELECT k.cityid, k.gameid, t.target, s.slot,
             coalesce(x.total, coalesce(gm.game_mean, am.area_mean)) AS v
      FROM keys k JOIN targets t USING (gameid) CROSS JOIN range(1, 4) s(slot)
      LEFT JOIN ord o ON o.gameid = k.gameid AND o.pos = t.tpos - 4 + s.slot
      LEFT JOIN tot x ON x.cityid = k.cityid AND x.gameid = k.gameid AND x.draw = o.draw
      LEFT JOIN gm ON gm.cityid = k.cityid AND gm.gameid = k.gameid
      LEFT JOIN am ON am.cityid = k.cityid),
hh AS (SELECT cityid, gameid, target, list(v ORDER BY slot) AS history FROM h GROUP BY ALL)
SELECT hh.cityid, hh.gameid, CAST(hh.target AS INTEGER) AS lotterynum, hh.history,
       (history[1] + history[2] + history[3]) / 3.0 + history[3] - history[1] AS forecast_amount,
       coalesce(x.total, 0.0) AS true_amount
FROM hh LEFT JOIN tot x ON x.cityid = hh.cityid AND x.gameid = hh.gameid AND x.draw = hh.target
