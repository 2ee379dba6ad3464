SELECT cid FROM nv
