-- Every change notification of a watched key, in change order, without deduplication.
SELECT seq, value FROM key_changes WHERE starts_with(key, 'pessoa:') ORDER BY seq
