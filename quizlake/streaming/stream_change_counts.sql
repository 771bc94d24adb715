-- Distinct notifications per ten-minute window, event and key prefix.
SELECT time_bucket(INTERVAL 10 MINUTE, changed_at) AS window_start, event,
       split_part(key, ':', 1) AS prefix, CAST(count(DISTINCT seq) AS BIGINT) AS changes
FROM key_changes GROUP BY 1, 2, 3
