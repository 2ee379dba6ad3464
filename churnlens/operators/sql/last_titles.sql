, played AS (
    SELECT l.viewerId, l.startdate, c.title_id
    FROM loaded l JOIN catalogue c ON c.asset_id = l.asset_id
    WHERE l.playingunixtimems > 0 AND l.viewerId IN (SELECT cid FROM cohort)
), final AS (
    SELECT viewerId, max(startdate) AS moment FROM played GROUP BY viewerId
)
SELECT p.title_id, (SELECT min(title) FROM catalogue c WHERE c.title_id = p.title_id) AS title,
       count(DISTINCT p.viewerId) AS watchers,
       count(DISTINCT CASE WHEN p.startdate = f.moment THEN p.viewerId END) AS last_watchers,
       100.0::DOUBLE * count(DISTINCT CASE WHEN p.startdate = f.moment THEN p.viewerId END)
           / count(DISTINCT p.viewerId) AS last_share
FROM played p JOIN final f ON f.viewerId = p.viewerId
GROUP BY p.title_id
