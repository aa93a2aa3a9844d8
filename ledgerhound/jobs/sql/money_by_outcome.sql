SELECT outcome, count(DISTINCT acct_nbr) AS account_count,
       count(DISTINCT acct_nbr) FILTER (tx_seq IS NOT NULL) AS active_accounts,
       coalesce(sum(tx_amt) FILTER (drcr = 1), 0)::DECIMAL(28, 2) AS money_in,
       coalesce(sum(tx_amt) FILTER (drcr = 0), 0)::DECIMAL(28, 2) AS money_out
FROM {account_outcomes} LEFT JOIN bank_txns USING (acct_nbr)
GROUP BY outcome
