SELECT *
FROM {amount_features}
JOIN {time_pattern_features} USING (data_month, acct_nbr)
JOIN {channel_features} USING (data_month, acct_nbr)
JOIN {counterparty_features} USING (data_month, acct_nbr)
JOIN {risk_indicator_features} USING (data_month, acct_nbr)
