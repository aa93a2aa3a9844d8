SELECT acct_nbr, count(*) AS report_count, min(data_dt) AS first_report_day, max(data_dt) AS last_report_day
FROM watchlist
WHERE acct_nbr IS NOT NULL
GROUP BY acct_nbr
