SELECT acct_nbr, cust_id, cancel_no_contact, is_digital, acct_open_dt,
       min(data_month) OVER (PARTITION BY acct_nbr) AS first_month, data_month AS last_month
FROM {accepted_accounts}
QUALIFY data_month = max(data_month) OVER (PARTITION BY acct_nbr)
