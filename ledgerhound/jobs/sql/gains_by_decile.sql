WITH placed AS (
    SELECT *, (1 + 10 * (row_number() OVER (ORDER BY fraud_prob DESC, acct_nbr) - 1) // count(*) OVER ())::INT AS decile
    FROM {labelled_risk}
)
SELECT decile, count(*) AS account_count, sum(is_fraud)::BIGINT AS fraud_count,
       min(fraud_prob) AS min_prob, max(fraud_prob) AS max_prob,
       coalesce(sum(fraud_count) OVER (ORDER BY decile) / nullif(sum(fraud_count) OVER (), 0), 0) AS cumulative_recall,
       coalesce(fraud_count / account_count / nullif((SELECT avg(is_fraud) FROM placed), 0), 0) AS lift
FROM placed
GROUP BY decile
