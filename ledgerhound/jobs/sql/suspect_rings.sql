WITH RECURSIVE suspects AS (
    SELECT acct_nbr, outcome != 'false_alarm' AS is_reported FROM {account_outcomes} WHERE outcome != 'cleared'
), links AS (
    FROM {transfer_links} WHERE neighbour IN (SELECT acct_nbr FROM suspects)
), reachable(origin, acct_nbr) AS (
    SELECT acct_nbr, acct_nbr FROM suspects
    UNION
    SELECT origin, neighbour FROM reachable JOIN links USING (acct_nbr) WHERE origin < neighbour
)
SELECT acct_nbr, ring_id, count(*) OVER ring AS ring_size, count(*) FILTER (is_reported) OVER ring AS ring_reported,
       is_reported
FROM suspects JOIN (SELECT acct_nbr, min(origin) AS ring_id FROM reachable GROUP BY acct_nbr) USING (acct_nbr)
WINDOW ring AS (PARTITION BY ring_id)
