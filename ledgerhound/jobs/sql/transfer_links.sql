WITH transfers AS (SELECT acct_nbr, own_trans_acct FROM bank_txns WHERE own_trans_acct NOT IN ('', acct_nbr))
SELECT acct_nbr, own_trans_acct AS neighbour FROM transfers
UNION
SELECT own_trans_acct, acct_nbr FROM transfers
