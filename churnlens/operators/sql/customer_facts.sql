SELECT v.cid, v.win_mins, v.any_mins, v.any_bucket, v.wtype,
       v.cid IN (SELECT cid FROM nv) AS no_viewing,
       p.cid IS NOT NULL AS tried,
       coalesce((SELECT count(*) FROM raw r WHERE r.viewerId = v.cid), 0) AS attempts,
       p."primary", p.failed_sessions
FROM customer_viewing v LEFT JOIN primary_cause p ON p.cid = v.cid
