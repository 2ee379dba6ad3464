, named AS (
    SELECT CASE WHEN place IN ('Unknown', 'Others') THEN place ELSE
               array_to_string(list_transform(range(1, length(place) + 1), lambda i: CASE
                   WHEN i = 1 OR NOT regexp_matches(substring(place, i - 1, 1), '\p{L}') THEN upper(substring(place, i, 1))
                   ELSE lower(substring(place, i, 1)) END), '') END AS country,
           payment_method, offer_type, cid
    FROM (SELECT coalesce(nullif(trim(country), ''), 'Unknown') AS place,
                 coalesce(nullif(payment_method, ''), 'Unknown') AS payment_method,
                 coalesce(nullif(offer_type, ''), 'Unknown') AS offer_type, cid FROM cohort)
), levels AS (
    SELECT country, payment_method, offer_type, grouping(country, payment_method, offer_type) AS level,
           count(DISTINCT cid) AS churned,
           count(DISTINCT CASE WHEN cid IN (SELECT cid FROM nv) THEN cid END) AS no_viewing,
           count(DISTINCT CASE WHEN cid IN (SELECT viewerId FROM raw) THEN cid END) AS tried
    FROM named GROUP BY CUBE (country, payment_method, offer_type)
), shares AS (
    SELECT *, 100.0::DOUBLE * no_viewing / churned AS no_viewing_share FROM levels WHERE churned > 0
)
SELECT s.country, s.payment_method, s.offer_type, s.churned, s.no_viewing, s.tried, s.no_viewing_share,
       CASE WHEN a.no_viewing_share = 0 THEN 0.0 ELSE s.no_viewing_share / a.no_viewing_share END AS times_average
FROM shares s, (SELECT no_viewing_share FROM shares WHERE level = 7) a
