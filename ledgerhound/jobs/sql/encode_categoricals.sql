SELECT tx_seq, data_month,
       if(branch_no IS NULL, 0, dense_rank() OVER (monthly ORDER BY branch_no NULLS LAST)) - 1 AS branch_no_code,
       if(emp_no IS NULL, 0, dense_rank() OVER (monthly ORDER BY emp_no NULLS LAST)) - 1 AS emp_no_code,
       if(own_trans_id IS NULL, 0, dense_rank() OVER (monthly ORDER BY own_trans_id NULLS LAST)) - 1
           AS own_trans_id_code,
       if(day_of_week IS NULL, 0, dense_rank() OVER (monthly ORDER BY day_of_week NULLS LAST)) - 1 AS day_of_week_code
FROM bank_txns
WINDOW monthly AS (PARTITION BY data_month)
