WITH RECURSIVE shares AS (SELECT DISTINCT order_id, account_number FROM fills WHERE account_number IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT a.account_number, b.account_number AS partner FROM shares a JOIN shares b USING (order_id)
),
reach AS (
    SELECT account_number, account_number AS member FROM shares
    UNION
    SELECT r.account_number, partner FROM reach r JOIN links l ON l.account_number = member
),
leads AS (SELECT account_number, min(member) AS lead_account FROM reach GROUP BY ALL),
held AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM broker_positions
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
sides AS (
    SELECT business_date, account_number, coalesce(lead_account, account_number) AS group_account, security_code,
           side, sum(lots) AS lots
    FROM held LEFT JOIN leads USING (account_number)
    GROUP BY ALL
)
SELECT business_date, group_account, security_code, count(DISTINCT account_number) AS account_count,
       coalesce(sum(lots) FILTER (side = 'B'), 0)::BIGINT AS long_lots,
       coalesce(sum(lots) FILTER (side = 'S'), 0)::BIGINT AS short_lots,
       report_lots, bool_and(lots < report_lots) AS only_as_group
FROM sides JOIN security_master USING (security_code)
GROUP BY ALL
HAVING long_lots >= report_lots OR short_lots >= report_lots
