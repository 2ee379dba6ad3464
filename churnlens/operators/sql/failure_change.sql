, good AS (
    SELECT viewerId, startdate, list(deviceos) AS devices, list(cdn) AS edges FROM viewer_log WHERE NOT failed GROUP BY 1, 2
), moments AS (
    SELECT f.viewerId, f.startdate, max(g.startdate) AS last_good
    FROM (SELECT DISTINCT viewerId, startdate FROM viewer_log WHERE failed) f
    LEFT JOIN good g ON g.viewerId = f.viewerId AND g.startdate < f.startdate
    GROUP BY 1, 2
)
SELECT f.viewerId, f.startdate, f.deviceos, f.cdn, m.last_good, NOT list_contains(g.devices, f.deviceos) AS device_changed,
       NOT list_contains(g.edges, f.cdn) AS edge_changed
FROM viewer_log f
JOIN moments m ON m.viewerId = f.viewerId AND m.startdate = f.startdate
LEFT JOIN good g ON g.viewerId = f.viewerId AND g.startdate = m.last_good
WHERE f.failed
