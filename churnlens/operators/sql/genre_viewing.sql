, played AS (
    SELECT l.viewerId, l.playingunixtimems AS ms, l.viewerId IN (SELECT cid FROM cohort) AS churned,
           coalesce(nullif(lower(trim(c.genre, ' ')), ''), 'unknown') AS genre
    FROM loaded l LEFT JOIN catalogue c ON c.asset_id = l.asset_id
    WHERE l.asset_id NOT IN ('', 'null') AND l.viewerId NOT IN ('', 'null')
      AND l.playingunixtimems BETWEEN 1 AND 86400000
), sums AS (
    SELECT genre, count(DISTINCT CASE WHEN churned THEN viewerId END) AS churned_viewers,
           count(DISTINCT CASE WHEN NOT churned THEN viewerId END) AS other_viewers,
           CAST(sum(CASE WHEN churned THEN ms ELSE 0 END) AS BIGINT) AS churned_ms,
           CAST(sum(CASE WHEN churned THEN 0 ELSE ms END) AS BIGINT) AS other_ms
    FROM played GROUP BY genre
)
SELECT *, coalesce(100.0::DOUBLE * churned_ms / nullif((SELECT sum(churned_ms) FROM sums), 0), 0) AS churned_share,
       coalesce(100.0::DOUBLE * other_ms / nullif((SELECT sum(other_ms) FROM sums), 0), 0) AS other_share
FROM sums
