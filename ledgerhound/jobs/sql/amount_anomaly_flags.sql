WITH peers AS (
    SELECT tx_seq, data_month, acct_nbr, tx_amt, (tx_amt::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
           count(cents) OVER account AS n, sum(cents) OVER account AS total, sum(cents * cents) OVER account AS squares
    FROM bank_txns
    WINDOW account AS (PARTITION BY data_month, acct_nbr)
)
SELECT tx_seq, data_month, acct_nbr, tx_amt,
       CASE WHEN n > 1 THEN (n * cents - total) / n
            / coalesce(nullif(sqrt((n * squares - total * total) / n / (n - 1)), 0), 1) END AS amount_zscore,
       coalesce(cents > 2 * round_even(total / n, 0), false) AS is_large_amount
FROM peers
