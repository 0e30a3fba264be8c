-- Newest finished RandomForest run (ties: greatest id).
SELECT model_record_uuid, algorithm, model_file_path, start_time FROM model_runs
WHERE algorithm = 'RandomForest' AND end_time IS NOT NULL
ORDER BY start_time DESC, model_record_uuid DESC LIMIT 1
