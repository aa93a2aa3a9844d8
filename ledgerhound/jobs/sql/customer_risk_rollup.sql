SELECT cust_id, count(*) AS account_count, count(fraud_prob) AS scored_count,
       count(*) FILTER (fraud_prob > 0.5) AS high_risk_count,
       count(*) FILTER (acct_nbr IN {reported_accounts}) AS reported_count, max(fraud_prob) AS max_fraud_prob,
       first(acct_nbr ORDER BY fraud_prob DESC, acct_nbr) FILTER (fraud_prob IS NOT NULL) AS riskiest_account
FROM (SELECT DISTINCT cust_id, acct_nbr FROM bank_accounts WHERE cust_id IS NOT NULL)
LEFT JOIN saved_risk USING (acct_nbr)
GROUP BY cust_id
