WITH flagged AS (
    SELECT 'custom' AS settings, data_month, acct_nbr,
           tx_time IN (22, 23, 0, 1, 2, 3, 4) AS at_night, channel_code IN (17, 18) AS is_risky
    FROM bank_txns
    UNION ALL
    SELECT 'default', data_month, acct_nbr, tx_time BETWEEN 0 AND 5, channel_code IN (15, 17, 18) FROM bank_txns
)
SELECT settings, data_month, acct_nbr,
       count(*) FILTER (at_night) / count(*) AS high_risk_hour_ratio,
       count(*) FILTER (at_night) AS high_risk_hour_count,
       count(*) FILTER (is_risky) / count(*) AS high_risk_channel_ratio,
       count(*) FILTER (is_risky) AS high_risk_channel_count
FROM flagged
GROUP BY ALL
