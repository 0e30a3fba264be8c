-- Sales reports loaded after the stored high-water mark, one per sale_id.
SELECT DISTINCT s.* FROM draw_sales s
WHERE epoch_ms(s.loadtime) > (SELECT coalesce(max(max_timestamp), 0) FROM sync_marks WHERE ts_type = 'draw_sales')
