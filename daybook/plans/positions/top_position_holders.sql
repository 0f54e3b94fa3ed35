WITH held AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM broker_positions
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
nets AS (
    SELECT business_date, security_code, account_number, sum(signed_lots)::BIGINT AS net_lots FROM held GROUP BY ALL
)
SELECT business_date, security_code,
       (row_number() OVER (market ORDER BY abs(net_lots) DESC, account_number))::INT AS holder_rank,
       account_number, net_lots, abs(net_lots) / sum(abs(net_lots)) OVER market AS share
FROM nets
WHERE net_lots <> 0
WINDOW market AS (PARTITION BY business_date, security_code)
QUALIFY holder_rank <= 5
