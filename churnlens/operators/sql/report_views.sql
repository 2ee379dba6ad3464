-- Named subqueries of one churn report in DuckDB SQL, written directly from the figure definitions
-- (sessions are joined once per customer start date, as the definitions say). Parameters:
-- ${start}, ${end} (inclusive period), ${grace} (grace length in days), ${history} (first session day).
cohort AS (
    SELECT Customer_External_ID AS cid,
           Subscription_ID AS subscription_id,
           CAST(Subscription_start_date AS DATE) AS sub_start,
           Subscription_calender_date_gp_${grace} AS churn_date,
           CAST(Last_login_date AS DATE) AS last_login,
           Country AS country,
           Payment_method AS payment_method,
           Offer_type AS offer_type,
           Dir_indir AS dir_indir
    FROM subscriptions
    WHERE non_commercial <> 1 AND daily_weekly_flag <> 1 AND promo <> 1
      AND Subscription_type_gp_${grace} = 'churned'
      AND Subscription_calender_date_gp_${grace} BETWEEN DATE '${start}' AND DATE '${end}'
      AND Customer_External_ID IS NOT NULL
      AND trim(Customer_External_ID) NOT IN ('', 'null')
),
loaded_all AS (
    SELECT viewerid AS viewerId, startdate, asset_id, playingunixtimems, country, errorlist, startuperror,
           deviceos, cdn
    FROM viewer_sessions
    WHERE lower(country) IN (SELECT lower(country) FROM view_countries WHERE country IS NOT NULL)
      AND CAST(startdate AS DATE) >= DATE '${history}'
      AND viewerid IS NOT NULL AND strpos(viewerid, '.') = 0
      AND asset_id IS NOT NULL AND (strpos(asset_id, '-') > 0 OR regexp_full_match(asset_id, '[0-9]*'))
),
loaded AS (
    SELECT * FROM loaded_all WHERE CAST(startdate AS DATE) <= DATE '${end}'
),
usable AS (
    SELECT viewerId, CAST(startdate AS DATE) AS session_date, playingunixtimems AS play_ms,
           CAST(playingunixtimems AS DOUBLE) / 60000 AS mins
    FROM loaded
    WHERE asset_id NOT IN ('', 'null') AND viewerId NOT IN ('', 'null')
),
pairs AS (
    SELECT DISTINCT cid, sub_start FROM cohort
),
window_split AS (
    SELECT p.cid, p.sub_start,
           CAST(coalesce(sum(CASE WHEN u.session_date >= p.sub_start THEN u.play_ms END), 0) AS BIGINT) AS win_ms,
           CAST(coalesce(sum(CASE WHEN u.session_date < p.sub_start THEN u.play_ms END), 0) AS BIGINT) AS out_ms
    FROM pairs p LEFT JOIN usable u ON u.viewerId = p.cid
    GROUP BY p.cid, p.sub_start
),
cust AS (
    SELECT cid, CAST(sum(win_ms) AS BIGINT) AS win_ms, CAST(sum(out_ms) AS BIGINT) AS out_ms
    FROM window_split GROUP BY cid
),
customer_viewing AS (
    SELECT cid, win_ms, out_ms, win_ms + out_ms AS any_ms,
           CAST(win_ms AS DOUBLE) / 60000 AS win_mins,
           CAST(out_ms AS DOUBLE) / 60000 AS out_mins,
           CAST(win_ms + out_ms AS DOUBLE) / 60000 AS any_mins,
           CASE WHEN win_ms <= 0 THEN 'No viewing' WHEN win_ms <= 60000 THEN '0-1 min'
                WHEN win_ms <= 600000 THEN '1-10 min' ELSE '>10 min' END AS win_bucket,
           CASE WHEN win_ms + out_ms <= 0 THEN 'No viewing' WHEN win_ms + out_ms <= 60000 THEN '0-1 min'
                WHEN win_ms + out_ms <= 600000 THEN '1-10 min' ELSE '>10 min' END AS any_bucket,
           CASE WHEN win_ms > 0 AND out_ms = 0 THEN 'Sub window only'
                WHEN win_ms = 0 AND out_ms > 0 THEN 'Outside window only'
                WHEN win_ms = 0 AND out_ms = 0 THEN 'No viewing' ELSE 'Both' END AS wtype
    FROM cust
),
buckets AS (
    SELECT * FROM (VALUES (1, 'No viewing'), (2, '0-1 min'), (3, '1-10 min'), (4, '>10 min')) b(ord, bucket)
),
viewing_buckets AS (
    SELECT b.ord, b.bucket,
           (SELECT count(*) FROM customer_viewing v WHERE v.win_bucket = b.bucket) AS win_customers,
           (SELECT count(*) FROM customer_viewing v WHERE v.any_bucket = b.bucket) AS any_customers
    FROM buckets b
),
viewing_patterns AS (
    SELECT p.ord, p.pattern, (SELECT count(*) FROM customer_viewing v WHERE v.wtype = p.pattern) AS customers
    FROM (VALUES (1, 'Sub window only'), (2, 'Both'), (3, 'Outside window only'), (4, 'No viewing')) p(ord, pattern)
),
nv AS (
    SELECT cid FROM customer_viewing WHERE any_ms = 0
),
raw AS (
    SELECT l.viewerId, l.startdate, l.asset_id, l.playingunixtimems, l.country, l.errorlist, l.startuperror,
           (l.playingunixtimems IS NULL OR l.playingunixtimems <= 0) AS zero_play,
           (l.asset_id IS NULL OR l.asset_id IN ('', 'null')) AS missing_asset
    FROM loaded l JOIN nv ON l.viewerId = nv.cid
),
tried AS (
    SELECT DISTINCT viewerId AS cid FROM raw
),
nvd AS (
    SELECT c.*, CASE WHEN t.cid IS NULL THEN 0 ELSE 1 END AS tried
    FROM cohort c JOIN nv ON c.cid = nv.cid LEFT JOIN tried t ON c.cid = t.cid
),
zs AS (
    SELECT (SELECT count(*) FROM customer_viewing) AS total,
           (SELECT count(*) FROM customer_viewing WHERE any_bucket = 'No viewing') AS zero,
           (SELECT count(*) FROM tried) AS failed
),
zero_split AS (
    SELECT total, zero, failed, zero - failed AS nosess, total - zero AS watched,
           CASE WHEN total = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * zero / total END AS zero_share,
           CASE WHEN total = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * (zero - failed) / total END AS nosess_share,
           CASE WHEN total = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * failed / total END AS failed_share
    FROM zs
),
raw_session_totals AS (
    SELECT count(*) AS sessions,
           count(DISTINCT viewerId) AS viewers,
           count(*) FILTER (WHERE zero_play) AS zero_play,
           count(*) FILTER (WHERE missing_asset) AS missing_asset,
           count(DISTINCT viewerId) FILTER (WHERE missing_asset) AS missing_asset_viewers,
           coalesce(sum(CAST(playingunixtimems AS DOUBLE) / 60000) FILTER (WHERE missing_asset), 0) AS missing_asset_mins
    FROM raw
),
login_labels AS (
    SELECT cid,
           CASE WHEN last_login IS NULL THEN 'Never logged in'
                WHEN DATE '${end}' - last_login <= 7 THEN 'Within 7 days'
                WHEN DATE '${end}' - last_login <= 30 THEN '8-30 days'
                WHEN DATE '${end}' - last_login <= 90 THEN '31-90 days'
                WHEN DATE '${end}' - last_login <= 180 THEN '91-180 days'
                ELSE '180+ days' END AS bucket
    FROM nvd
),
login_recency AS (
    SELECT o.ord, o.bucket, count(DISTINCT l.cid) AS customers
    FROM (VALUES (1, 'Never logged in'), (2, 'Within 7 days'), (3, '8-30 days'), (4, '31-90 days'),
                 (5, '91-180 days'), (6, '180+ days')) o(ord, bucket)
    JOIN login_labels l ON l.bucket = o.bucket
    GROUP BY o.ord, o.bucket
),
login_rollup AS (
    SELECT coalesce(sum(customers) FILTER (WHERE bucket IN ('91-180 days', '180+ days')), 0) AS over_90,
           coalesce(sum(customers) FILTER (WHERE bucket IN ('Within 7 days', '8-30 days')), 0) AS within_30,
           coalesce(sum(customers) FILTER (WHERE bucket = 'Never logged in'), 0) AS never
    FROM login_recency
),
by_country AS (
    SELECT CASE WHEN country IS NULL OR country = '' THEN 'Unknown' ELSE country END AS country,
           count(DISTINCT cid) AS customers
    FROM nvd GROUP BY 1
),
normalised AS (
    SELECT name AS country, CAST(sum(customers) AS BIGINT) AS customers
    FROM (
        SELECT customers,
               CASE WHEN country IN ('Unknown', 'Others') OR length(country) = 0 THEN country
                    ELSE array_to_string(list_transform(range(1, length(country) + 1), lambda i:
                         CASE WHEN i = 1 OR NOT regexp_matches(substring(country, i - 1, 1), '\p{L}')
                              THEN upper(substring(country, i, 1)) ELSE lower(substring(country, i, 1)) END), '')
               END AS name
        FROM by_country
    ) GROUP BY name
),
ranked_countries AS (
    SELECT country, customers, row_number() OVER (ORDER BY customers DESC, country ASC) AS rank
    FROM normalised
),
payment_by_tried AS (
    SELECT method,
           count(DISTINCT cid) FILTER (WHERE tried = 0) AS no_session,
           count(DISTINCT cid) FILTER (WHERE tried = 1) AS tried
    FROM (SELECT CASE WHEN payment_method IS NULL OR payment_method = '' THEN 'Unknown' ELSE payment_method END AS method,
                 cid, tried FROM nvd)
    GROUP BY method
),
payment_total AS (
    SELECT p.method, p.no_session + p.tried AS customers, p.tried,
           CASE WHEN m.channel = 'app' THEN 'app' ELSE 'partner' END AS channel,
           m.country_hint,
           CASE WHEN p.no_session + p.tried = 0 THEN 0.0
                ELSE CAST(100 AS DOUBLE) * p.tried / (p.no_session + p.tried) END AS tried_rate
    FROM payment_by_tried p LEFT JOIN payment_methods m ON m.method = p.method
),
channel_sums AS (
    SELECT c.channel,
           coalesce((SELECT sum(customers) FROM payment_total t WHERE t.channel = c.channel), 0) AS customers,
           coalesce((SELECT sum(tried) FROM payment_total t WHERE t.channel = c.channel), 0) AS tried
    FROM (VALUES ('app'), ('partner')) c(channel)
),
channel_rates AS (
    SELECT channel, CAST(customers AS BIGINT) AS customers, CAST(tried AS BIGINT) AS tried,
           CASE WHEN customers = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * tried / customers END AS tried_rate,
           CASE WHEN channel = 'app' THEN (SELECT method FROM payment_total WHERE channel = 'app'
                                            ORDER BY tried DESC, method ASC LIMIT 1) END AS top_method
    FROM channel_sums
),
offer_mix AS (
    SELECT offer_type, dir_indir, customers,
           row_number() OVER (ORDER BY customers DESC, offer_type ASC, dir_indir ASC) AS rank
    FROM (
        SELECT CASE WHEN offer_type IS NULL OR offer_type = '' THEN 'Unknown' ELSE offer_type END AS offer_type,
               CASE WHEN dir_indir IS NULL OR dir_indir = '' THEN 'Unknown' ELSE dir_indir END AS dir_indir,
               count(DISTINCT cid) AS customers
        FROM nvd GROUP BY 1, 2
    )
),
age_buckets AS (
    SELECT * FROM (VALUES (1, '0-7 days', 0, 7), (2, '8-30 days', 8, 30), (3, '31-90 days', 31, 90),
                          (4, '91-180 days', 91, 180), (5, '181-365 days', 181, 365),
                          (6, '365+ days', 366, 1000000)) a(ord, bucket, lo, hi)
),
subscription_age AS (
    SELECT a.ord, a.bucket, a.lo, a.hi, count(DISTINCT n.cid) AS customers
    FROM age_buckets a JOIN nvd n ON DATE '${end}' - n.sub_start BETWEEN a.lo AND a.hi
    GROUP BY a.ord, a.bucket, a.lo, a.hi
),
classified AS (
    SELECT viewerId, startdate, errorlist, startuperror,
           CASE WHEN trim(upper(coalesce(errorlist, ''))) = '' THEN 'silent'
                WHEN strpos(upper(coalesce(errorlist, '')), 'NOT_ENTITLED') > 0 THEN 'entitlement'
                WHEN strpos(upper(coalesce(errorlist, '')), 'DRM') > 0 THEN 'drm'
                WHEN strpos(upper(coalesce(errorlist, '')), 'NSURLERRORDOMAIN') > 0
                  OR strpos(upper(coalesce(errorlist, '')), '-1102') > 0 THEN 'ios'
                WHEN strpos(upper(coalesce(errorlist, '')), 'DASH MANIFEST') > 0
                  OR strpos(upper(coalesce(errorlist, '')), '403') > 0 THEN 'cdn'
                ELSE 'other' END AS cause
    FROM raw WHERE zero_play
),
cause_counts AS (
    SELECT c.viewerId AS cid, c.cause, count(*) AS sessions, e.priority
    FROM classified c LEFT JOIN error_causes e ON e.cause = c.cause
    GROUP BY c.viewerId, c.cause, e.priority
),
primary_pick AS (
    SELECT cid, cause AS "primary"
    FROM (SELECT cid, cause, row_number() OVER (PARTITION BY cid ORDER BY sessions DESC, priority ASC) AS rn
          FROM cause_counts)
    WHERE rn = 1
),
failed_counts AS (
    SELECT viewerId AS cid, count(*) AS failed_sessions FROM classified GROUP BY viewerId
),
cohort_country AS (
    SELECT cid, min(country) AS country FROM cohort GROUP BY cid
),
primary_cause AS (
    SELECT t.cid, coalesce(p."primary", 'other') AS "primary",
           coalesce(f.failed_sessions, 0) AS failed_sessions,
           coalesce(cc.country, 'Unknown') AS country
    FROM tried t
    LEFT JOIN primary_pick p ON p.cid = t.cid
    LEFT JOIN failed_counts f ON f.cid = t.cid
    LEFT JOIN cohort_country cc ON cc.cid = t.cid
),
cause_by_country AS (
    SELECT "primary", country, count(*) AS customers, CAST(sum(failed_sessions) AS BIGINT) AS sessions
    FROM primary_cause GROUP BY "primary", country
),
cause_totals AS (
    SELECT c."primary", CAST(sum(c.customers) AS BIGINT) AS customers, CAST(sum(c.sessions) AS BIGINT) AS sessions,
           list({'country': c.country, 'customers': c.customers, 'sessions': c.sessions}
                ORDER BY c.customers DESC, c.country ASC) AS countries
    FROM cause_by_country c GROUP BY c."primary"
),
cause_summary AS (
    SELECT t."primary", t.customers, t.sessions, e.label, e.root_cause, e.priority,
           CASE WHEN t."primary" <> 'other' THEN
                row_number() OVER (PARTITION BY t."primary" <> 'other'
                                   ORDER BY t.customers DESC, e.priority ASC, t."primary" ASC) END AS named_rank,
           t.countries
    FROM cause_totals t LEFT JOIN error_causes e ON e.cause = t."primary"
),
cause_top AS (
    SELECT s."primary", u.rank, u.entry.country AS country, u.entry.customers AS customers,
           u.entry.sessions AS sessions
    FROM cause_summary s,
         LATERAL (SELECT generate_subscripts(s.countries, 1) AS rank, unnest(s.countries) AS entry) u
),
retry_per_viewer AS (
    SELECT viewerId, count(*) AS n, count(*) FILTER (WHERE zero_play) AS err FROM raw GROUP BY viewerId
),
retry_buckets AS (
    SELECT o.ord, o.bucket, count(*) AS customers, CAST(sum(r.n) AS BIGINT) AS sessions,
           CAST(sum(r.err) AS BIGINT) AS failed,
           CASE WHEN sum(r.n) = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * sum(r.err) / sum(r.n) END AS failed_share
    FROM retry_per_viewer r
    JOIN (VALUES (1, '1 attempt'), (2, '2-3'), (3, '4-10'), (4, '11-50'), (5, '50+')) o(ord, bucket)
      ON o.bucket = CASE WHEN r.n = 1 THEN '1 attempt' WHEN r.n <= 3 THEN '2-3' WHEN r.n <= 10 THEN '4-10'
                         WHEN r.n <= 50 THEN '11-50' ELSE '50+' END
    GROUP BY o.ord, o.bucket
),
retry_rollup AS (
    SELECT coalesce(sum(customers) FILTER (WHERE bucket IN ('11-50', '50+')), 0) AS heavy_customers,
           coalesce(sum(sessions) FILTER (WHERE bucket IN ('11-50', '50+')), 0) AS heavy_sessions,
           coalesce(sum(customers) FILTER (WHERE bucket = '50+'), 0) AS over_50_customers,
           coalesce(sum(customers) FILTER (WHERE bucket = '1 attempt'), 0) AS once_customers
    FROM retry_buckets
),
age_peak_row AS (
    SELECT bucket, customers, lo, hi FROM subscription_age ORDER BY customers DESC, ord ASC LIMIT 1
),
offer_totals AS (
    SELECT coalesce(sum(customers), 0) AS offer_total,
           coalesce(sum(customers) FILTER (WHERE lower(dir_indir) = 'indirect'), 0) AS indirect
    FROM offer_mix
),
all_terms AS (
    SELECT DISTINCT Customer_External_ID AS cid, Subscription_ID AS subscription_id,
           CAST(Subscription_start_date AS DATE) AS sub_start,
           coalesce(Subscription_calender_date_gp_30 - 30, Subscription_calender_date_gp_60 - 60,
                    Subscription_calender_date_gp_90 - 90) AS term_end,
           coalesce(non_commercial <> 1 AND daily_weekly_flag <> 1 AND promo <> 1, false) AS eligible
    FROM subscriptions
    WHERE Customer_External_ID IS NOT NULL AND trim(Customer_External_ID) NOT IN ('', 'null')
      AND CAST(Subscription_start_date AS DATE) <= DATE '${end}'
),
viewer_log AS (
    SELECT * REPLACE (coalesce(nullif(deviceos, ''), 'Unknown') AS deviceos, coalesce(nullif(cdn, ''), 'Unknown') AS cdn),
           playingunixtimems IS NULL OR playingunixtimems <= 0 AS failed
    FROM loaded WHERE viewerId NOT IN ('', 'null')
)
