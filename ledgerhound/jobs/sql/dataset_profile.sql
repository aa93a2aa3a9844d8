WITH cells AS (
    FROM (SELECT data_month AS month, acct_nbr AS account, COLUMNS(*)::VARCHAR FROM bank_txns)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (month, account))))
)
SELECT month AS data_month, column_name, count(*) AS row_count, count(DISTINCT account) AS account_count,
       count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count
FROM cells
GROUP BY ALL
