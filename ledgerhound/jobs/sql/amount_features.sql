WITH accounts AS (
    SELECT data_month, acct_nbr, sum(tx_amt) AS total, max(tx_amt) AS highest, min(tx_amt) AS lowest,
           round_even((total * 100)::DOUBLE / count(tx_amt), 0) AS mean_cents,
           round_even(stddev_samp(tx_amt) * 100, 0) AS deviation_cents,
           round_even((sum(pb_bal) * 100)::DOUBLE / count(pb_bal), 0) AS balance_cents,
           min(pb_bal) AS lowest_balance, count(*) FILTER (is_large_amount) / count(*) AS large_tx_ratio
    FROM bank_txns JOIN (SELECT tx_seq, is_large_amount FROM {amount_anomaly_flags}) USING (tx_seq)
    GROUP BY data_month, acct_nbr
)
SELECT data_month, acct_nbr,
       coalesce(mean_cents / 100, 0) AS avg_tx_amount, coalesce(deviation_cents / 100, 0) AS std_tx_amount,
       coalesce(highest::DOUBLE, 0) AS max_tx_amount, coalesce(lowest::DOUBLE, 0) AS min_tx_amount,
       coalesce(total::DOUBLE, 0) AS total_tx_amount, coalesce(balance_cents / 100, 0) AS avg_balance,
       coalesce(lowest_balance::DOUBLE, 0) AS min_balance, large_tx_ratio,
       coalesce(round_even((total * 1000000)::DOUBLE / nullif(balance_cents + 100, 0), 0) / 10000, 0)
           AS balance_usage_ratio
FROM accounts
