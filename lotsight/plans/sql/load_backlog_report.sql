-- Rows newer than each stored mark, the newest time and the lag behind it.
WITH times AS (
    SELECT 'draw_sales' AS ts_type, epoch_ms(loadtime) AS t FROM (SELECT DISTINCT sale_id, loadtime FROM draw_sales)
    UNION ALL
    SELECT 'score_log', coalesce(epoch_ms(try_strptime(preds_time, '%Y-%m-%d %H:%M:%S')), 0) FROM score_log
    UNION ALL
    SELECT 'user_feed', coalesce(epoch_ms(try_strptime(regexp_extract(file_name, '([0-9]{8})\.csv$', 1), '%Y%m%d')), 0) FROM user_feed
)
SELECT m.ts_type, m.max_timestamp, max(t) AS newest_timestamp, greatest(max(t) - m.max_timestamp, 0) AS lag_ms,
       count(*) FILTER (WHERE t > m.max_timestamp) AS waiting_rows
FROM sync_marks m LEFT JOIN times USING (ts_type) GROUP BY m.ts_type, m.max_timestamp
