WITH accounts AS (
    SELECT fraud_prob, is_fraud, is_digital, cancel_no_contact, yearlyincomelevel, cnty_cd
    FROM {labelled_risk}
    LEFT JOIN (FROM {accepted_accounts} WHERE data_month = 202412) USING (acct_nbr)
    LEFT JOIN {accepted_customers} USING (data_month, cust_id)
), cells AS (
    SELECT dimension, segment_value,
           count(*) FILTER (fraud_prob > 0.5 AND is_fraud = 1) AS true_positives,
           count(*) FILTER (fraud_prob > 0.5 AND is_fraud = 0) AS false_positives,
           count(*) FILTER (fraud_prob <= 0.5 AND is_fraud = 1) AS false_negatives,
           count(*) FILTER (fraud_prob <= 0.5 AND is_fraud = 0) AS true_negatives
    FROM accounts
    UNPIVOT INCLUDE NULLS (segment_value FOR dimension IN (is_digital, cancel_no_contact, yearlyincomelevel, cnty_cd))
    GROUP BY ALL
)
SELECT *,
       coalesce(true_positives / nullif(true_positives + false_positives, 0), 0) AS "precision",
       coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
       coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1_score
FROM cells
