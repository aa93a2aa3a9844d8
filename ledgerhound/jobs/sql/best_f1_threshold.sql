WITH best AS (
    SELECT threshold, 2 * "precision" * recall / ("precision" + recall + 1e-8) AS curve_f1
    FROM {pr_curve}
    ORDER BY curve_f1 DESC, threshold
    LIMIT 1
), examples AS {holdout_examples},
applied AS (
    SELECT threshold, curve_f1,
           (SELECT count(*) FROM examples WHERE fraud_prob > threshold AND is_fraud = 1) AS true_positives,
           (SELECT count(*) FROM examples WHERE fraud_prob > threshold AND is_fraud = 0) AS false_positives,
           (SELECT count(*) FROM examples WHERE fraud_prob <= threshold AND is_fraud = 1) AS false_negatives
    FROM best
)
SELECT threshold, curve_f1, true_positives + false_positives AS flagged_rows,
       coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
       coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
       coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1_score
FROM applied
