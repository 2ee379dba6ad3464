SELECT r.heavy_customers, r.heavy_sessions, r.over_50_customers, r.once_customers,
       CASE WHEN t.sessions = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * r.heavy_sessions / t.sessions END AS heavy_session_share,
       CASE WHEN z.failed = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * r.heavy_customers / z.failed END AS heavy_customer_share
FROM retry_rollup r, raw_session_totals t, zero_split z
