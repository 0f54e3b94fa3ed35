WITH held AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM broker_positions
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
)
SELECT business_date, account_number, security_code, description,
       coalesce(sum(lots) FILTER (side = 'B'), 0)::BIGINT AS long_lots,
       coalesce(sum(lots) FILTER (side = 'S'), 0)::BIGINT AS short_lots, report_lots
FROM held JOIN security_master USING (security_code)
GROUP BY ALL
HAVING long_lots >= report_lots OR short_lots >= report_lots
