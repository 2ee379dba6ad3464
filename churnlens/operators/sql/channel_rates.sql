SELECT channel, customers, tried, tried_rate, top_method FROM channel_rates
