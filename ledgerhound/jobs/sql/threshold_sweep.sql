WITH accounts AS {labelled_risk},
cells AS (
    SELECT pct::INT AS threshold_pct,
           (SELECT count(*) FROM accounts WHERE fraud_prob > pct / 100 AND is_fraud = 1) AS true_positives,
           (SELECT count(*) FROM accounts WHERE fraud_prob > pct / 100 AND is_fraud = 0) AS false_positives
    FROM range(101) percentages(pct)
), all_cells AS (
    SELECT *, (SELECT count(DISTINCT acct_nbr) FROM watchlist) - true_positives AS false_negatives,
           (SELECT count(*) FROM accounts WHERE is_fraud = 0) - false_positives AS true_negatives
    FROM cells
)
SELECT *,
       coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
       coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
       coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1_score
FROM all_cells
