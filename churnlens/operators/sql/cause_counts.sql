SELECT cid, cause, sessions, priority FROM cause_counts
