SELECT * FROM (SELECT DISTINCT * FROM bank_accounts)
QUALIFY count(*) OVER (PARTITION BY data_month, acct_nbr) = 1
