WITH examples AS (
    SELECT feature, value, (acct_nbr IN {reported_accounts})::INT AS is_fraud
    FROM bank_txns JOIN {feature_values} USING (data_month, acct_nbr)
    WHERE data_month = 202412
)
SELECT feature,
       CASE WHEN min(value) < max(value) AND min(is_fraud) < max(is_fraud)
            THEN round(abs(corr(value, is_fraud)), 12) END AS correlation,
       (row_number() OVER (ORDER BY correlation DESC NULLS LAST, feature))::INT AS corr_rank,
       coalesce(correlation > 0.9, false) AS leakage_suspect
FROM examples
GROUP BY feature
