SELECT tx_seq, f.*, CASE WHEN data_month = 202412 THEN (acct_nbr IN {reported_accounts})::INT END AS is_fraud
FROM bank_txns JOIN {account_features} f USING (data_month, acct_nbr)
