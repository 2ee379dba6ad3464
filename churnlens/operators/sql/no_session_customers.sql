SELECT cid FROM nv WHERE cid NOT IN (SELECT viewerId FROM loaded)
