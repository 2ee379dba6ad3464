SELECT CAST(startdate AS DATE) AS day, coalesce(nullif(deviceos, ''), 'Unknown') AS deviceos,
       coalesce(nullif(cdn, ''), 'Unknown') AS cdn, count(*) AS sessions,
       count(CASE WHEN coalesce(playingunixtimems, 0) <= 0 THEN 1 END) AS failed,
       count(DISTINCT CASE WHEN coalesce(playingunixtimems, 0) <= 0 THEN viewerId END) AS failed_viewers,
       100.0::DOUBLE * count(CASE WHEN coalesce(playingunixtimems, 0) <= 0 THEN 1 END) / count(*) AS failed_share
FROM loaded_all
GROUP BY 1, 2, 3
