SELECT cid, "primary", failed_sessions, country FROM primary_cause
