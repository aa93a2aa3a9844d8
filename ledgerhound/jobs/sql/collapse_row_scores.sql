WITH accounts AS (
    SELECT acct_nbr, count(*) AS row_count, arg_min(fraud_prob, tx_seq) AS raw_prob,
           raw_prob::VARCHAR::DECIMAL(30, 24) * 10000 AS scaled
    FROM holdout_scores
    GROUP BY acct_nbr
)
SELECT acct_nbr, row_count, if(scaled % 2 = 0.5, floor(scaled), round(scaled))::DOUBLE / 10000 AS fraud_prob,
       (raw_prob > 0.5)::INT AS is_fraud_predicted, fraud_prob > 0.5 AS high_risk
FROM accounts
