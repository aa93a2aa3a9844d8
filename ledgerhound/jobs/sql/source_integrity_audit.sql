SELECT data_month, 'unlisted_account' AS issue, acct_nbr AS key_value, count(*) AS row_count
FROM bank_txns ANTI JOIN bank_accounts USING (data_month, acct_nbr) GROUP BY ALL
UNION ALL
SELECT data_month, 'unlisted_customer', cust_id, count(*)
FROM bank_txns ANTI JOIN bank_customers USING (data_month, cust_id) WHERE cust_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT data_month, 'conflicting_account', acct_nbr, count(*)
FROM (SELECT DISTINCT * FROM bank_accounts) GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT data_month, 'conflicting_customer', cust_id, count(*)
FROM (SELECT DISTINCT * FROM bank_customers) GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT data_month, 'repeated_booking', acct_nbr, count(*)
FROM (SELECT * EXCLUDE (tx_seq) FROM bank_txns EXCEPT ALL SELECT DISTINCT * EXCLUDE (tx_seq) FROM bank_txns)
GROUP BY ALL
