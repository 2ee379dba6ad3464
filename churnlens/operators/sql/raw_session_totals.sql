SELECT * FROM raw_session_totals
