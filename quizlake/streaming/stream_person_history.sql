-- Every value of a watched key, and the change that ended it.
WITH c AS (SELECT DISTINCT seq, changed_at, event, key, value FROM key_changes WHERE starts_with(key, 'pessoa:')), n AS (
  SELECT *, lead(changed_at) OVER w AS valid_to, lead(event) OVER w AS ended_by FROM c WINDOW w AS (PARTITION BY key ORDER BY seq)
)
SELECT seq, key, value, changed_at AS valid_from, valid_to, ended_by FROM n WHERE event NOT IN ('del', 'expired')
