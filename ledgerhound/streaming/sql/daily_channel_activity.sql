SELECT tx_date, channel_code, count(*) AS tx_count, coalesce(sum(tx_amt), 0)::DECIMAL(28, 2) AS total_amount,
       count(*) FILTER (tx_time BETWEEN 0 AND 5) AS night_count,
       count(*) FILTER (same_number_ip > 0 OR same_number_uuid > 0) AS shared_count
FROM bank_txns
WHERE tx_date IS NOT NULL
GROUP BY ALL
