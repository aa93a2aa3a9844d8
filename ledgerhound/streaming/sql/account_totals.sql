SELECT data_month, acct_nbr, count(*) AS tx_count, coalesce(sum(tx_amt), 0)::DECIMAL(28, 2) AS total_tx_amount,
       coalesce(max(tx_amt), 0) AS max_tx_amount, coalesce(min(pb_bal), 0) AS min_balance,
       count(*) FILTER (tx_time BETWEEN 0 AND 5) AS high_risk_hour_count,
       count(*) FILTER (channel_code IN (15, 17, 18)) AS high_risk_channel_count,
       coalesce(sum(same_number_ip), 0)::BIGINT AS total_ip_reuse,
       coalesce(sum(same_number_uuid), 0)::BIGINT AS total_uuid_reuse,
       count(DISTINCT own_trans_acct) AS unique_counterparties
FROM bank_txns
GROUP BY ALL
