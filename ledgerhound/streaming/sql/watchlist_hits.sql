SELECT tx_seq, side, reported_acct, first_report_day, tx_date::BIGINT - first_report_day AS days_after_report, tx_amt
FROM (
    SELECT tx_seq, tx_date, tx_amt, 'account' AS side, acct_nbr AS reported_acct FROM bank_txns
    UNION ALL
    SELECT tx_seq, tx_date, tx_amt, 'counterparty', own_trans_acct FROM bank_txns
)
JOIN {watchlist_accounts} ON acct_nbr = reported_acct AND first_report_day <= tx_date
