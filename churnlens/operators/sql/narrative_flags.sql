SELECT z.nosess > z.failed AS silent_over_failed,
       coalesce(z.total > 0 AND CAST(z.zero AS DOUBLE) / z.total BETWEEN 0.17 AND 0.23, false) AS zero_share_usual,
       coalesce(z.zero > 0 AND CAST(l.over_90 AS DOUBLE) / z.zero > 0.5, false) AS mostly_long_silent,
       (SELECT tried_rate FROM channel_rates WHERE channel = 'app') > (SELECT tried_rate FROM channel_rates WHERE channel = 'partner') AS app_above_partner,
       coalesce(z.zero > 0 AND CAST(coalesce((SELECT customers FROM age_peak_row), 0) AS DOUBLE) / z.zero > 0.5
                AND o.offer_total > 0 AND CAST(o.indirect AS DOUBLE) / o.offer_total > 0.5, false) AS acquisition_wave,
       coalesce(t.sessions > 0 AND CAST(r.heavy_sessions AS DOUBLE) / t.sessions >= 0.45, false) AS heavy_retry_half,
       l.never = 0 AS none_never_logged,
       (SELECT count(*) FROM (SELECT cid FROM (SELECT DISTINCT cid, sub_start FROM cohort) GROUP BY cid HAVING count(*) > 1)) > 0 AS has_multi_start,
       coalesce((SELECT sum(customers) FROM subscription_age), 0) <> z.zero OR o.offer_total <> z.zero AS counts_overlap
FROM zero_split z, login_rollup l, offer_totals o, retry_rollup r, raw_session_totals t
