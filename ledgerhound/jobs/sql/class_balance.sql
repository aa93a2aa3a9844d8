SELECT is_fraud, count(*) AS tx_count, tx_count / sum(tx_count) OVER () AS tx_share,
       count(DISTINCT acct_nbr) AS account_count, account_count / sum(account_count) OVER () AS account_share
FROM (SELECT acct_nbr, (acct_nbr IN {reported_accounts})::INT AS is_fraud FROM bank_txns WHERE data_month = 202412)
GROUP BY is_fraud
