SELECT DISTINCT acct_nbr FROM watchlist WHERE acct_nbr IS NOT NULL
