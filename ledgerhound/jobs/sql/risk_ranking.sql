SELECT acct_nbr, fraud_prob, if(fraud_prob > 0.5, 'Y', '') AS y,
       row_number() OVER (ORDER BY fraud_prob DESC, acct_nbr) AS risk_rank
FROM saved_risk
