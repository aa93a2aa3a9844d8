FROM (SELECT data_month, acct_nbr, COLUMNS(* EXCLUDE (data_month, acct_nbr))::DOUBLE FROM {account_features})
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (data_month, acct_nbr))))
