WITH cells AS (
    SELECT count(*) FILTER (fraud_prob > 0.5 AND is_fraud = 1) AS true_positives,
           count(*) FILTER (fraud_prob > 0.5 AND is_fraud = 0) AS false_positives,
           count(*) FILTER (fraud_prob <= 0.5 AND is_fraud = 1) AS false_negatives,
           count(*) FILTER (fraud_prob <= 0.5 AND is_fraud = 0) AS true_negatives
    FROM {holdout_examples}
)
SELECT *, coalesce((true_positives + true_negatives) / nullif((SELECT count(*) FROM holdout_scores), 0), 0) AS accuracy,
       coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
       coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
       coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1_score
FROM cells
