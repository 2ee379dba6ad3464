, streams AS (
    SELECT DISTINCT viewerid, stream_id, startdate, enddate FROM stream_log
    WHERE enddate > startdate AND viewerid NOT IN ('', 'null') AND strpos(viewerid, '.') = 0
), moments AS (
    SELECT viewerid, startdate AS moment FROM streams UNION SELECT viewerid, enddate FROM streams
), running AS (
    SELECT m.viewerid, m.moment, count(DISTINCT s.stream_id) AS n
    FROM moments m LEFT JOIN streams s ON s.viewerid = m.viewerid AND s.startdate <= m.moment AND m.moment < s.enddate
    GROUP BY 1, 2
), timed AS (
    SELECT *, lead(moment) OVER (PARTITION BY viewerid ORDER BY moment) AS until, max(n) OVER (PARTITION BY viewerid) AS peak FROM running
)
SELECT t.viewerid, (SELECT count(DISTINCT stream_id) FROM streams s WHERE s.viewerid = t.viewerid) AS streams, peak,
       min(CASE WHEN n = peak THEN moment END) AS peak_from,
       coalesce(sum(CASE WHEN n > 1 THEN epoch_us(until) - epoch_us(moment) END), 0)::DOUBLE / 60000000 AS parallel_minutes,
       t.viewerid IN (SELECT cid FROM cohort) AS churned
FROM timed t GROUP BY t.viewerid, peak
