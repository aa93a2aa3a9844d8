SELECT acct_nbr, if(fraud_prob > 0.5, 'Y', '') AS y, remark FROM answer_sheet LEFT JOIN saved_risk USING (acct_nbr)
