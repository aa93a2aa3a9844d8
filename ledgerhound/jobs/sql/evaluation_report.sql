WITH accounts AS {account_outcomes},
sides AS (
    SELECT is_actual,
           struct_pack(count := count(fraud_prob), mean := avg(fraud_prob), std := stddev_samp(fraud_prob),
                       min := min(fraud_prob), p25 := quantile_cont(fraud_prob, 0.25), p50 := median(fraud_prob),
                       p75 := quantile_cont(fraud_prob, 0.75), max := max(fraud_prob)) AS scores
    FROM (VALUES (true), (false)) side(is_actual) LEFT JOIN accounts ON is_actual = (outcome IN ('caught', 'missed'))
    GROUP BY is_actual
)
SELECT count(*) FILTER (outcome = 'caught') AS true_positives,
       count(*) FILTER (outcome = 'false_alarm') AS false_positives,
       count(*) FILTER (outcome = 'missed') AS false_negatives,
       count(*) FILTER (outcome = 'cleared') AS true_negatives,
       coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
       coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
       coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1_score,
       count(fraud_prob) AS total_accounts,
       (SELECT count(DISTINCT acct_nbr) FROM watchlist) AS actual_fraud_count,
       count(*) FILTER (fraud_prob > 0.5) AS predicted_fraud_count,
       (SELECT scores FROM sides WHERE is_actual) AS actual_fraud_scores,
       (SELECT scores FROM sides WHERE NOT is_actual) AS non_fraud_scores,
       coalesce(min(acct_nbr, 10) FILTER (outcome = 'missed'), []) AS missed_fraud_sample,
       coalesce(min(acct_nbr, 10) FILTER (outcome = 'false_alarm'), []) AS false_alarms_sample
FROM accounts
