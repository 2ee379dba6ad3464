SELECT "primary", rank, country, customers, sessions FROM cause_top WHERE rank <= 4
