SELECT data_month, acct_nbr, count(own_trans_acct) AS unique_counterparties, sum(n)::BIGINT AS total_transactions,
       coalesce(max(n) / nullif(total_transactions, 0), 0) AS top_counterparty_ratio,
       coalesce(round_even(10000 * unique_counterparties / nullif(total_transactions, 0), 0) / 10000, 0)
           AS counterparty_diversity_ratio
FROM (SELECT data_month, acct_nbr, own_trans_acct, count(own_trans_acct) AS n FROM bank_txns GROUP BY ALL)
GROUP BY data_month, acct_nbr
