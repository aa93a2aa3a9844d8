SELECT data_month, acct_nbr, count(*) FILTER (is_foreign) AS cross_bank_count,
       count(DISTINCT own_trans_acct) FILTER (is_foreign) AS cross_bank_counterparties,
       coalesce(cross_bank_count / nullif(count(own_trans_acct), 0), 0) AS cross_bank_ratio,
       coalesce(sum(tx_amt) FILTER (is_foreign AND drcr = 1), 0)::DECIMAL(28, 2) AS cross_bank_in,
       coalesce(sum(tx_amt) FILTER (is_foreign AND drcr = 0), 0)::DECIMAL(28, 2) AS cross_bank_out
FROM (
    SELECT *, own_trans_acct IS NOT NULL AND own_trans_acct NOT IN (SELECT acct_nbr FROM bank_accounts) AS is_foreign
    FROM bank_txns
)
GROUP BY data_month, acct_nbr
