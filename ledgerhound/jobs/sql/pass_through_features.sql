WITH days AS (
    SELECT data_month, acct_nbr, tx_date,
           coalesce(sum(tx_amt) FILTER (drcr = 1 AND tx_amt > 0), 0) AS received,
           coalesce(sum(tx_amt) FILTER (drcr = 0 AND tx_amt > 0 AND tx_date IS NOT NULL), 0) AS paid
    FROM bank_txns
    GROUP BY ALL
)
SELECT data_month, acct_nbr, sum(received)::DECIMAL(28, 2) AS money_in,
       sum(least(received, paid))::DECIMAL(28, 2) AS passed_on,
       count(*) FILTER (received > 0 AND paid > 0) AS pass_through_days,
       coalesce(passed_on::DOUBLE / nullif(money_in::DOUBLE, 0), 0) AS pass_through_ratio
FROM days
GROUP BY data_month, acct_nbr
