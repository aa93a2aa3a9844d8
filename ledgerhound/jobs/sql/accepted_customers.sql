SELECT * FROM (SELECT DISTINCT * FROM bank_customers)
QUALIFY count(*) OVER (PARTITION BY data_month, cust_id) = 1
