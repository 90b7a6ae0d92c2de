-- Where the hash of its id puts each past application.
subsets AS (
    SELECT sk_id_curr, target,
           ('0x' || md5('1234:sample:' || sk_id_curr)[:8])::BIGINT % 10000 < 1000 AS in_sample,
           IF(('0x' || md5('1234:split:' || sk_id_curr)[:8])::BIGINT % 10000 < 8000, 'train', 'holdout') AS subset
    FROM application_train
)
