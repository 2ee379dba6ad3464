SELECT period_id,
       day(period_start) = 1 AND period_end = last_day(period_end) AND date_trunc('month', period_start) = date_trunc('month', period_end) AS full_month,
       CASE WHEN day(period_start) = 1 AND period_end = last_day(period_end) AND date_trunc('month', period_start) = date_trunc('month', period_end)
            THEN strftime(period_end, '%B %Y')
            ELSE CAST(day(period_start) AS VARCHAR) || strftime(period_start, ' %b %Y') || ' to ' || CAST(day(period_end) AS VARCHAR) || strftime(period_end, ' %b %Y') END AS long_label,
       CASE WHEN day(period_start) = 1 AND period_end = last_day(period_end) AND date_trunc('month', period_start) = date_trunc('month', period_end)
            THEN strftime(period_end, '%b %Y')
            ELSE CAST(day(period_start) AS VARCHAR) || strftime(period_start, ' %b %Y') || ' to ' || CAST(day(period_end) AS VARCHAR) || strftime(period_end, ' %b %Y') END AS short_label,
       CASE WHEN day(period_start) = 1 AND period_end = last_day(period_end) AND date_trunc('month', period_start) = date_trunc('month', period_end)
            THEN strftime(period_end, '%b%Y')
            ELSE strftime(period_start, '%Y%m%d') || '-' || strftime(period_end, '%Y%m%d') END AS file_tag,
       CAST(day(period_end) AS VARCHAR) || strftime(period_end, ' %b') AS cut_label,
       CAST(grace_days AS VARCHAR) || '-day' AS grace_label
FROM report_periods
