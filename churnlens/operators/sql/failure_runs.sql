, rows_once AS (
    SELECT DISTINCT *, playingunixtimems IS NULL OR playingunixtimems <= 0 AS failed FROM loaded WHERE viewerId NOT IN ('', 'null')
), numbered AS (
    SELECT viewerId, startdate, failed,
           count(CASE WHEN NOT failed THEN 1 END) OVER (PARTITION BY viewerId ORDER BY startdate, NOT failed ROWS UNBOUNDED PRECEDING) AS run,
           min(CASE WHEN NOT failed THEN startdate END) OVER (
               PARTITION BY viewerId ORDER BY startdate, NOT failed ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS works_again
    FROM rows_once
)
SELECT viewerId, min(startdate) AS first_failed, max(startdate) AS last_failed, count(*) AS failures, min(works_again) AS works_again,
       (epoch_us(min(works_again)) - epoch_us(min(startdate)))::DOUBLE / 60000000 AS wait_minutes
FROM numbered WHERE failed GROUP BY viewerId, run
