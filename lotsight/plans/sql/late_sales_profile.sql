-- Reports and amount per game, draw and the draw that was open when they were loaded.
WITH sd AS (SELECT DISTINCT sale_id, gameid, regexp_replace(saledrawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS drawnumber, loadtime, drawsaleamount
            FROM draw_sales WHERE saledrawnumber IS NOT NULL),
cal AS (SELECT gameid, regexp_replace(drawnumber, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS draw, drawbegintime, drawendtime FROM draw_calendar),
opened AS (SELECT sd.*, (SELECT max(draw) FROM cal WHERE cal.gameid = sd.gameid AND drawbegintime < sd.loadtime AND sd.loadtime < drawendtime) AS open_draw FROM sd)
SELECT gameid, drawnumber, open_draw, count(*) AS n_reports, CAST(sum(drawsaleamount) AS DECIMAL(28,2)) AS amount
FROM opened GROUP BY gameid, drawnumber, open_draw
