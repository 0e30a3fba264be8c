-- Model number, day, daily serial and run time of every classifier training run.
WITH r AS (SELECT *, CAST(start_time AS DATE) AS run_day FROM model_runs WHERE model_type = '分类模型'),
s AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_day ORDER BY start_time, model_record_uuid) AS INTEGER) AS serial FROM r)
SELECT model_record_uuid, run_day, serial,
       algorithm || '||' || strftime(run_day, '%Y%m%d') || lpad(CAST(serial AS VARCHAR), CAST(greatest(3, length(CAST(serial AS VARCHAR))) AS INTEGER), '0') AS modelnumber,
       CAST(epoch_ms(end_time) - epoch_ms(start_time) AS BIGINT) AS take_time
FROM s
