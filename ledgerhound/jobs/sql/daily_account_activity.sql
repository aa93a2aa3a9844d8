SELECT acct_nbr, tx_date, count(*) AS tx_count, count(*) FILTER (tx_time BETWEEN 0 AND 5) AS night_count,
       coalesce(sum(tx_amt) FILTER (drcr = 1), 0)::DECIMAL(28, 2) AS money_in,
       coalesce(sum(tx_amt) FILTER (drcr = 0), 0)::DECIMAL(28, 2) AS money_out,
       min(pb_bal) AS min_balance,
       tx_date::BIGINT - lag(tx_date) OVER days AS days_since_previous,
       count(*) - lag(count(*)) OVER days AS count_change
FROM bank_txns
WHERE tx_date IS NOT NULL
GROUP BY acct_nbr, tx_date
WINDOW days AS (PARTITION BY acct_nbr ORDER BY tx_date)
