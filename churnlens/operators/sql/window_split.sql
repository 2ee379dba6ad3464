SELECT cid, sub_start, win_ms, out_ms FROM window_split
