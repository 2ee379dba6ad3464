SELECT row_number() OVER (ORDER BY pos) AS ord, segment, customers,
       CASE WHEN z.zero = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * customers / z.zero END AS share_of_zero,
       CASE WHEN z.total = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * customers / z.total END AS share_of_total,
       root_cause
FROM (
    SELECT 0 AS pos, 'Dormant, no session' AS segment, (SELECT nosess FROM zero_split) AS customers,
           'Disengagement; no session opened' AS root_cause
    UNION ALL
    SELECT named_rank, label, customers, root_cause FROM cause_summary WHERE named_rank IS NOT NULL
    UNION ALL
    SELECT 1000, 'Tried, other errors', customers, root_cause FROM cause_summary WHERE "primary" = 'other' AND customers > 0
    UNION ALL
    SELECT 1001, 'Total no viewing', (SELECT zero FROM zero_split), NULL
) s, zero_split z
