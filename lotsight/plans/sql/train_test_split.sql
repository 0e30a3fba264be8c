-- Seeded per-account split: test when the md5-derived uniform value is below 0.3.
SELECT account,
       CASE WHEN ('0x' || substr(md5(concat_ws(chr(1), '42', account)), 1, 8))::BIGINT / 4294967296.0 < 0.3
            THEN 'test' ELSE 'train' END AS side
FROM risk_train
