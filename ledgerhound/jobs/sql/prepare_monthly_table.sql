SELECT t.*, a.cancel_no_contact, a.is_digital, a.acct_open_dt,
       c.aum_amt, c.date_of_birth, c.yearlyincomelevel, c.cnty_cd,
       CASE WHEN t.data_month = 202412 THEN (t.acct_nbr IN {reported_accounts})::INT END AS is_fraud
FROM bank_txns t
LEFT JOIN {accepted_accounts} a ON a.data_month = t.data_month AND a.acct_nbr = t.acct_nbr
LEFT JOIN {accepted_customers} c ON c.data_month = t.data_month AND c.cust_id = t.cust_id
