WITH running AS (
    SELECT data_month, acct_nbr, tx_seq,
           if(max(same_number_ip) OVER so_far > 0, 3, 0) + if(max(same_number_uuid) OVER so_far > 0, 3, 0)
               + 2 * cancel_no_contact::BIGINT + if(is_digital > 0.8, 2, 0) AS tenths
    FROM bank_txns JOIN {accepted_accounts} USING (data_month, acct_nbr)
    WINDOW so_far AS (PARTITION BY data_month, acct_nbr ORDER BY tx_seq)
)
SELECT data_month, acct_nbr, min(tx_seq) AS alert_tx_seq,
       arg_min(tenths, tx_seq) / 10 AS alert_score, arg_max(tenths, tx_seq) / 10 AS final_score
FROM running
WHERE tenths > 5
GROUP BY ALL
