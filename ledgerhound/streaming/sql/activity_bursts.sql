SELECT acct_nbr, min(tx_date) AS first_day, max(tx_date) AS last_day, count(*) AS tx_count,
       coalesce(sum(tx_amt), 0)::DECIMAL(28, 2) AS total_amount
FROM (
    SELECT *, tx_date - dense_rank() OVER (PARTITION BY acct_nbr ORDER BY tx_date) AS run
    FROM bank_txns
    WHERE tx_date IS NOT NULL
)
GROUP BY acct_nbr, run
