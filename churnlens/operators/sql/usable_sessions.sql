SELECT viewerId, session_date, play_ms, mins FROM usable
