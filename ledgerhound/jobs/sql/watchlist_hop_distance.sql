WITH RECURSIVE links AS {transfer_links},
reached(acct_nbr, hops, nearest_reported) USING KEY (acct_nbr) AS (
    SELECT acct_nbr, 0, acct_nbr FROM {reported_accounts}
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_reported)
    FROM reached JOIN links USING (acct_nbr)
    WHERE neighbour NOT IN (SELECT acct_nbr FROM recurring.reached)
    GROUP BY neighbour
)
FROM reached
