SELECT *, (acct_nbr IN {reported_accounts})::INT AS is_fraud FROM holdout_scores
