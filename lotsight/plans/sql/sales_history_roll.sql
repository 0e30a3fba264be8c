-- Later preparation run: stored histories advanced to the current targets, new keys added.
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
         LEFT JOIN am ON am.cityid = k.cityid),
recent AS (SELECT cityid, gameid, lotterynum AS target_draw, list(coalesce(total, baseline - 1.0) ORDER BY slot) AS rec,
                  any_value(baseline) AS baseline, max(CASE WHEN slot = 10 THEN total END) AS t10
           FROM hist GROUP BY cityid, gameid, lotterynum),
names AS (SELECT cityid,
                 coalesce(arg_min(provinceid, sale_id) FILTER (WHERE provinceid IS NOT NULL), '') AS provinceid,
                 coalesce(arg_min(regexp_replace(provincename, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'), sale_id) FILTER (WHERE provincename IS NOT NULL), '') AS provincename,
                 coalesce(arg_min(cityname, sale_id) FILTER (WHERE cityname IS NOT NULL), '') AS cityname
          FROM draw_sales WHERE cityid IS NOT NULL GROUP BY cityid),
gnames AS (SELECT gameid, arg_min(gamename, sale_id) FILTER (WHERE gamename IS NOT NULL) AS gamename
           FROM draw_sales WHERE gameid IN ('10001', '10003') GROUP BY gameid),
st AS (SELECT *, [amount1, amount2, amount3, amount4, amount5, amount6, amount7, amount8, amount9, amount10] AS h FROM history_state),
movable AS (SELECT st.*, t.target_draw, t.target_pos - (SELECT count(*) FROM ord o WHERE o.gameid = st.gameid AND o.draw < st.lotterynum) AS k
            FROM st JOIN tpos t USING (gameid) WHERE st.period = 'draw'),
moved AS (SELECT m.uuid, m.period,
                 CASE WHEN m.k >= 1 THEN m.target_draw ELSE m.lotterynum END AS lotterynum,
                 CASE WHEN m.k >= 1 THEN '2026-06-30 21:00:00' ELSE m.preds_time END AS preds_time,
                 m.provincename, m.provinceid, m.cityname, m.cityid, m.gamename, m.gameid,
                 CASE WHEN m.k >= 10 THEN r.rec
                      WHEN m.k >= 1 THEN list_concat(m.h[m.k + 1:10], r.rec[11 - m.k:10])
                      ELSE m.h END AS h
          FROM movable m LEFT JOIN recent r ON r.cityid = m.cityid AND r.gameid = m.gameid),
fresh AS (SELECT md5(concat_ws(chr(1), 'draw', r.cityid, r.gameid, CAST(r.target_draw AS VARCHAR), '2026-06-30 21:00:00')) AS uuid,
                 'draw' AS period, r.target_draw AS lotterynum, '2026-06-30 21:00:00' AS preds_time,
                 coalesce(n.provincename, '') AS provincename, coalesce(n.provinceid, '') AS provinceid,
                 coalesce(n.cityname, '') AS cityname, r.cityid, coalesce(g.gamename, '') AS gamename, r.gameid,
                 list_concat(list_transform(range(9), lambda i: r.baseline), [coalesce(r.t10, r.baseline - 1.0)]) AS h
          FROM recent r LEFT JOIN names n USING (cityid) LEFT JOIN gnames g USING (gameid)
          WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.period = 'draw' AND st.cityid = r.cityid AND st.gameid = r.gameid)),
kept AS (SELECT uuid, period, lotterynum, preds_time, provincename, provinceid, cityname, cityid, gamename, gameid, h FROM st
         WHERE period IS NULL OR period <> 'draw' OR gameid IS NULL OR gameid NOT IN ('10001', '10003')),
alls AS (SELECT * FROM moved UNION ALL SELECT * FROM fresh UNION ALL SELECT * FROM kept)
SELECT uuid, period, CAST(lotterynum AS INTEGER) AS lotterynum, preds_time, provincename, provinceid, cityname, cityid, gamename, gameid,
       h[1] AS amount1, h[2] AS amount2, h[3] AS amount3, h[4] AS amount4, h[5] AS amount5, h[6] AS amount6, h[7] AS amount7, h[8] AS amount8, h[9] AS amount9, h[10] AS amount10
FROM alls
