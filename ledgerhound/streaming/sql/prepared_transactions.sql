SELECT tx_seq, data_month, acct_nbr, tx_date, tx_time, tx_amt, pb_bal, own_trans_acct, channel_code,
       same_number_ip, same_number_uuid, cancel_no_contact, is_digital,
       CASE WHEN versions IS NULL THEN 'unlisted' WHEN versions = 1 THEN 'listed' ELSE 'conflicting' END
           AS account_status
FROM bank_txns
LEFT JOIN {accepted_accounts} USING (data_month, acct_nbr)
LEFT JOIN (SELECT data_month, acct_nbr, count(*) AS versions FROM (SELECT DISTINCT * FROM bank_accounts) GROUP BY ALL)
    USING (data_month, acct_nbr)
