WITH by_row AS (
    SELECT data_month, acct_nbr,
           count(*) FILTER (is_high_risk_hour) / count(*) AS high_risk_hour_ratio,
           count(*) FILTER (is_high_risk_hour) AS high_risk_hour_count,
           coalesce(round_even(100 * sum(gap_hours) / count(gap_hours), 0) / 100, 0) AS avg_tx_interval_hours,
           coalesce(round_even(100 * stddev_samp(gap_hours), 0) / 100, 0) AS std_tx_interval_hours,
           coalesce(min(gap_hours), 0) AS min_tx_interval_hours
    FROM {transaction_signals}
    GROUP BY ALL
), by_day AS (
    SELECT data_month, acct_nbr, round_even(100 * sum(n) / count(*), 0) / 100 AS mean,
           round_even(100 * stddev_samp(n), 0) / 100 AS deviation
    FROM (SELECT data_month, acct_nbr, tx_date, count(*) AS n FROM bank_txns WHERE tx_date IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT by_row.*, coalesce(mean, 0) AS avg_daily_tx_count, coalesce(deviation, 0) AS std_daily_tx_count
FROM by_row LEFT JOIN by_day USING (data_month, acct_nbr)
