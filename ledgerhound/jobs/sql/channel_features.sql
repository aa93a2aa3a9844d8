WITH by_row AS (
    SELECT data_month, acct_nbr, count(*) AS n, count(*) FILTER (is_high_risk_channel) AS risky,
           count(*) FILTER (channel_changed) AS changes
    FROM {transaction_signals}
    GROUP BY ALL
), uses AS (
    SELECT data_month, acct_nbr, channel_code, count(*) AS n FROM bank_txns WHERE channel_code IS NOT NULL GROUP BY ALL
), by_channel AS (
    SELECT data_month, acct_nbr, count(*) AS channels, first(channel_code ORDER BY n DESC, channel_code) AS favourite
    FROM uses
    GROUP BY ALL
)
SELECT data_month, acct_nbr, risky / n AS high_risk_channel_ratio, risky AS high_risk_channel_count,
       coalesce(channels, 0) AS channel_diversity, coalesce(favourite::BIGINT, 0) AS main_channel,
       changes / n AS channel_change_ratio
FROM by_row LEFT JOIN by_channel USING (data_month, acct_nbr)
