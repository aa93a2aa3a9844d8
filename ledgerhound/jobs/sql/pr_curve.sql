SELECT fraud_prob AS threshold,
       (sum(sum(is_fraud)) OVER from_top)::BIGINT AS true_positives,
       (sum(sum(1 - is_fraud)) OVER from_top)::BIGINT AS false_positives,
       true_positives / (true_positives + false_positives) AS "precision",
       coalesce(true_positives / nullif(sum(sum(is_fraud)) OVER (), 0), 0) AS recall
FROM {holdout_examples}
GROUP BY fraud_prob
WINDOW from_top AS (ORDER BY fraud_prob DESC)
