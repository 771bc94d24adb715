-- Current value of each watched key: its latest notification unless that is a tombstone.
WITH l AS (
  SELECT key, arg_max(struct_pack(event, value, changed_at, seq), seq) AS s
  FROM key_changes WHERE starts_with(key, 'pessoa:') GROUP BY key
)
SELECT key, s.value AS value, s.changed_at AS changed_at, s.seq AS seq
FROM l WHERE s.event NOT IN ('del', 'expired')
