SELECT first_report_day AS report_day, count(*) AS reported_accounts, count(*) FILTER (fraud_prob > 0.5) AS caught,
       count(*) FILTER (fraud_prob <= 0.5) AS scored_low, count(*) FILTER (fraud_prob IS NULL) AS unscored,
       caught / reported_accounts AS recall
FROM {watchlist_accounts} LEFT JOIN saved_risk USING (acct_nbr)
GROUP BY first_report_day
