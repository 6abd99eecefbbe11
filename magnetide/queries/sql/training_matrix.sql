SELECT * EXCLUDE (class_size), max(class_size) OVER () / class_size AS weight
FROM (
    SELECT * EXCLUDE (kp, target_1h, target_3h, target_6h, row_index, split), target_3h AS label,
        count(*) OVER (PARTITION BY target_3h) AS class_size
    FROM {split_master}
    WHERE split = 'train'
)
