SELECT acct_nbr, fraud_prob,
       CASE WHEN is_reported THEN if(fraud_prob > 0.5, 'caught', 'missed')
            ELSE if(fraud_prob > 0.5, 'false_alarm', 'cleared') END AS outcome
FROM saved_risk FULL JOIN (SELECT acct_nbr, true AS is_reported FROM {reported_accounts}) USING (acct_nbr)
