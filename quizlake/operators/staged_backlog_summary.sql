-- Staging store size per key prefix.
SELECT split_part(key, ':', 1) AS prefix, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE cardinality(fields) = 0) AS BIGINT) AS empty_maps,
       CAST(sum(cardinality(fields)) AS BIGINT) AS fields
FROM staged_records GROUP BY 1
