-- Raw totals of the ten draws before each target, oldest first.
WITH sd AS (SELECT DISTINCT *, TRY_CAST(regexp_replace(saledrawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS INTEGER) AS draw FROM draw_sales),
ord AS (SELECT gameid, draw, CAST(row_number() OVER (PARTITION BY gameid ORDER BY draw) - 1 AS INTEGER) AS pos
        FROM (SELECT gameid, TRY_CAST(regexp_replace(drawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS INTEGER) AS draw FROM draw_calendar
              UNION SELECT gameid, draw FROM sd)
        WHERE draw IS NOT NULL AND gameid IN ('10001', '10003')),
games AS (SELECT unnest(['10001', '10003']) AS gameid),
latest AS (SELECT gameid, max(draw) AS latest_draw FROM sd WHERE gameid IN ('10001', '10003') GROUP BY gameid),
tg AS (SELECT g.gameid, l.latest_draw,
              EXISTS (SELECT 1 FROM draw_calendar c
                      WHERE c.gameid = g.gameid AND TRY_CAST(regexp_replace(c.drawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS INTEGER) = l.latest_draw
                        AND c.drawbegintime < TIMESTAMP '2026-06-30 21:00:00' AND TIMESTAMP '2026-06-30 21:00:00' < c.drawendtime) AS is_open
       FROM games g LEFT JOIN latest l USING (gameid)),
tgt AS (SELECT tg.*, CAST(CASE WHEN is_open THEN latest_draw
                          ELSE coalesce((SELECT min(o.draw) FROM ord o WHERE o.gameid = tg.gameid AND o.draw > tg.latest_draw),
                                        latest_draw + 1) END AS INTEGER) AS target_draw FROM tg),
tpos AS (SELECT tgt.*, (SELECT count(*) FROM ord o WHERE o.gameid = tgt.gameid AND o.draw < tgt.target_draw) AS target_pos FROM tgt),
slots AS (SELECT t.gameid, CAST(s.slot AS INTEGER) AS slot, o.draw
          FROM tpos t CROSS JOIN range(1, 11) s(slot)
          LEFT JOIN ord o ON o.gameid = t.gameid AND o.pos = t.target_pos - 11 + s.slot),
tot AS (SELECT cityid, gameid, draw, CAST(sum(drawsaleamount) AS DOUBLE) AS total FROM sd
        WHERE cityid IS NOT NULL AND drawsaleamount IS NOT NULL AND draw IS NOT NULL GROUP BY ALL),
gm AS (SELECT cityid, gameid, avg(total) AS game_mean FROM tot GROUP BY ALL),
am AS (SELECT cityid, avg(total) AS area_mean FROM tot GROUP BY ALL),
keys AS (SELECT c.cityid, g.gameid FROM (SELECT DISTINCT cityid FROM draw_sales WHERE cityid IS NOT NULL) c, games g),
hist AS (SELECT k.cityid, k.gameid, t.target_draw AS lotterynum, s.slot, x.total,
                coalesce(gm.game_mean, am.area_mean) AS baseline,
                coalesce(x.total, coalesce(gm.game_mean, am.area_mean) + CASE WHEN s.slot % 2 = 1 THEN -1.0 ELSE 1.0 END) AS amount
         FROM keys k JOIN tpos t USING (gameid) JOIN slots s ON s.gameid = k.gameid
         LEFT JOIN tot x ON x.cityid = k.cityid AND x.gameid = k.gameid AND x.draw = s.draw
         LEFT JOIN gm ON gm.cityid = k.cityid AND gm.gameid = k.gameid
         LEFT JOIN am ON am.cityid = k.cityid)
SELECT cityid, gameid, lotterynum, list(total ORDER BY slot) AS history,
       CAST(count(*) FILTER (WHERE total IS NULL) AS INTEGER) AS n_missing
FROM hist GROUP BY cityid, gameid, lotterynum
