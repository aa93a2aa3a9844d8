SELECT outcome, feature, count(*) AS account_count, avg(value) AS mean_value, median(value) AS median_value
FROM {feature_values} JOIN {account_outcomes} USING (acct_nbr)
WHERE data_month = 202412 AND fraud_prob IS NOT NULL
GROUP BY ALL
