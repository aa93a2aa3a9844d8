WITH activity AS (
    SELECT acct_nbr, fraud_prob, is_fraud = 1 AS already_reported, count(tx_seq) AS tx_count,
           count(*) FILTER (tx_time BETWEEN 0 AND 5) AS night_count,
           coalesce(sum(tx_amt), 0)::DECIMAL(28, 2) AS total_amount, max(tx_date) AS last_tx_date
    FROM {labelled_risk} LEFT JOIN bank_txns USING (acct_nbr)
    WHERE fraud_prob > 0.5
    GROUP BY ALL
), latest AS (
    FROM {accepted_accounts} QUALIFY data_month = max(data_month) OVER (PARTITION BY acct_nbr)
)
SELECT activity.*, cust_id, is_digital, aum_amt, cnty_cd
FROM activity LEFT JOIN latest USING (acct_nbr) LEFT JOIN {accepted_customers} USING (data_month, cust_id)
