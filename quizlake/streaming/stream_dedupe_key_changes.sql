-- One row per distinct notification.
SELECT DISTINCT seq, changed_at, event, key, value FROM key_changes
