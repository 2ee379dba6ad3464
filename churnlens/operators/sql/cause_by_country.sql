SELECT "primary", country, customers, sessions FROM cause_by_country
