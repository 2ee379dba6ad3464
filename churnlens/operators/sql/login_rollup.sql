SELECT l.over_90, l.within_30, l.never, z.zero,
       CASE WHEN z.zero = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * l.over_90 / z.zero END AS over_90_share
FROM login_rollup l, zero_split z
