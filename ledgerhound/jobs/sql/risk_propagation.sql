WITH RECURSIVE links AS {transfer_links},
accounts AS (
    SELECT acct_nbr, count(*) AS degree, acct_nbr IN {reported_accounts} AS is_reported FROM links GROUP BY acct_nbr
), spread(step, acct_nbr, exposure) AS (
    SELECT 0, acct_nbr, is_reported::DOUBLE FROM accounts
    UNION ALL
    SELECT step + 1, receiver.acct_nbr, 0.15 * receiver.is_reported::DOUBLE + 0.85 * sum(exposure / sender.degree)
    FROM spread
    JOIN accounts sender ON sender.acct_nbr = spread.acct_nbr
    JOIN links ON links.acct_nbr = spread.acct_nbr
    JOIN accounts receiver ON receiver.acct_nbr = neighbour
    WHERE step < 10
    GROUP BY step, receiver.acct_nbr, receiver.is_reported
)
SELECT acct_nbr, degree, is_reported, exposure FROM accounts JOIN spread USING (acct_nbr) WHERE step = 10
