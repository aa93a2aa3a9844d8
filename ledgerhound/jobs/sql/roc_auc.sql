WITH ranked AS (
    SELECT is_fraud, rank() OVER (ORDER BY fraud_prob) + (count(*) OVER (PARTITION BY fraud_prob) - 1) / 2 AS midrank
    FROM {holdout_examples}
)
SELECT count(*) FILTER (is_fraud = 1) AS fraud_rows, count(*) FILTER (is_fraud = 0) AS other_rows,
       (sum(midrank * is_fraud) - fraud_rows * (fraud_rows + 1) / 2) / nullif(fraud_rows * other_rows, 0) AS auc
FROM ranked
