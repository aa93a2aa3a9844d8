SELECT tx_seq, data_month, acct_nbr, DATE '1970-01-01' + tx_date AS tx_day,
       coalesce(tx_time BETWEEN 0 AND 5, false) AS is_high_risk_hour,
       coalesce(channel_code IN (15, 17, 18), false) AS is_high_risk_channel,
       24 * (tx_date::DOUBLE - lag(tx_date) OVER history) AS gap_hours,
       coalesce(channel_code != lag(channel_code) OVER history, true) AS channel_changed
FROM bank_txns
WINDOW history AS (PARTITION BY data_month, acct_nbr ORDER BY tx_date NULLS LAST, tx_seq)
