WITH seen AS (
    SELECT data_month, acct_nbr, own_trans_acct,
           data_month = min(data_month) OVER (PARTITION BY acct_nbr, own_trans_acct) AS is_new,
           data_month > min(data_month) OVER (PARTITION BY acct_nbr) AS was_active
    FROM bank_txns
)
SELECT data_month, acct_nbr, count(DISTINCT own_trans_acct) AS unique_counterparties,
       count(DISTINCT own_trans_acct) FILTER (is_new) AS new_counterparties,
       coalesce(new_counterparties / nullif(unique_counterparties, 0), 0) AS new_counterparty_ratio,
       bool_or(was_active) AS has_history
FROM seen
GROUP BY data_month, acct_nbr
