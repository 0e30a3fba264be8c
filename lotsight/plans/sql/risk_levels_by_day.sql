-- Scoring rows per day and trimmed province, pivoted into four level counts.
SELECT CAST(substr(preds_time, 1, 10) AS DATE) AS run_date, regexp_replace(provincename, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS provincename,
       count(*) FILTER (WHERE prediction = '正常') AS normalnum, count(*) FILTER (WHERE prediction = '轻度沉迷') AS mildlynum,
       count(*) FILTER (WHERE prediction = '中度沉迷') AS moderatenum, count(*) FILTER (WHERE prediction = '重度沉迷') AS heavynum
FROM score_log GROUP BY ALL
