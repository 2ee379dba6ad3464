SELECT method, customers, tried, channel, country_hint, tried_rate FROM payment_total
