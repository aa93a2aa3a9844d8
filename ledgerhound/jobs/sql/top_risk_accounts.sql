SELECT risk_rank::INT AS risk_rank, acct_nbr, fraud_prob, count(*) OVER () AS high_risk_count
FROM {risk_ranking}
WHERE fraud_prob > 0.5
QUALIFY risk_rank <= 10
