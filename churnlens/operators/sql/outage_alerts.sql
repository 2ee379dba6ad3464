, streams AS (
    SELECT date_trunc('hour', startdate) AS hour, coalesce(nullif(deviceos, ''), 'Unknown') AS deviceos,
           coalesce(nullif(cdn, ''), 'Unknown') AS cdn, count(DISTINCT stream_id) AS streams,
           count(DISTINCT CASE WHEN playingunixtimems IS NULL OR playingunixtimems <= 0 THEN stream_id END) AS failed
    FROM stream_log GROUP BY 1, 2, 3
), compared AS (
    SELECT h.*, CAST(coalesce(sum(b.streams), 0) AS BIGINT) AS before_streams, CAST(coalesce(sum(b.failed), 0) AS BIGINT) AS before_failed
    FROM streams h LEFT JOIN streams b
      ON b.deviceos = h.deviceos AND b.cdn = h.cdn AND b.hour >= h.hour - INTERVAL 24 HOUR AND b.hour < h.hour
    GROUP BY ALL
)
SELECT * FROM compared WHERE failed >= 5 AND failed * before_streams >= 3 * before_failed * streams
