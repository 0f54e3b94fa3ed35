WITH RECURSIVE shares AS (SELECT DISTINCT order_id, account_number FROM fills WHERE account_number IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT a.account_number, b.account_number AS partner FROM shares a JOIN shares b USING (order_id)
),
reach AS (
    SELECT account_number, account_number AS member FROM shares
    UNION
    SELECT r.account_number, partner FROM reach r JOIN links l ON l.account_number = member
)
SELECT account_number, min(member) AS group_account, count(*) AS group_size FROM reach GROUP BY ALL
