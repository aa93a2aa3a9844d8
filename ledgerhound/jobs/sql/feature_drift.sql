WITH shares AS (
    SELECT feature, value, data_month = 202412 AS in_train,
           sum(in_train::INT) OVER up_to_here / nullif(sum(in_train::INT) OVER whole, 0) AS train_share,
           sum(1 - in_train::INT) OVER up_to_here / nullif(sum(1 - in_train::INT) OVER whole, 0) AS test_share
    FROM {feature_values}
    WHERE data_month IN (202412, 202501)
    WINDOW whole AS (PARTITION BY feature), up_to_here AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(*) FILTER (in_train) AS train_accounts, count(*) FILTER (NOT in_train) AS test_accounts,
       avg(value) FILTER (in_train) AS train_mean, avg(value) FILTER (NOT in_train) AS test_mean,
       max(abs(train_share - test_share)) AS ks_distance
FROM shares
GROUP BY feature
