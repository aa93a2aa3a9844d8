WITH levels AS (
    SELECT round(risk_score * 10)::BIGINT AS score_tenths, count(*) AS account_count,
           count(*) FILTER (acct_nbr IN {reported_accounts}) AS fraud_count
    FROM {risk_indicator_features}
    WHERE data_month = 202412
    GROUP BY score_tenths
), cells AS (
    SELECT *, sum(fraud_count) OVER from_top AS true_positives,
           sum(account_count - fraud_count) OVER from_top AS false_positives,
           sum(fraud_count) OVER () - true_positives AS false_negatives
    FROM levels
    WINDOW from_top AS (ORDER BY score_tenths DESC)
)
SELECT score_tenths, account_count, fraud_count,
       coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
       coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
       coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1_score
FROM cells
