SELECT "primary", country, customers, sessions, per_customer,
       row_number() OVER (ORDER BY per_customer DESC, title DESC, customers DESC, sessions DESC, "primary" ASC, country ASC) = 1 AS is_top
FROM (
    SELECT "primary", country, customers, sessions, CAST(sessions AS DOUBLE) / customers AS per_customer,
           CASE WHEN country IN ('Unknown', 'Others') OR length(country) = 0 THEN country
                ELSE array_to_string(list_transform(range(1, length(country) + 1), lambda i:
                     CASE WHEN i = 1 OR NOT regexp_matches(substring(country, i - 1, 1), '\p{L}')
                          THEN upper(substring(country, i, 1)) ELSE lower(substring(country, i, 1)) END), '') END AS title
    FROM cause_by_country
    WHERE "primary" IN ('entitlement', 'silent', 'ios', 'cdn', 'drm') AND customers > 0
      AND sessions >= 50 AND CAST(sessions AS DOUBLE) / customers >= 10
)
