WITH held AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM broker_positions
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
valued AS (
    SELECT *, (settlement_price::DECIMAL(38, 6) - trade_price) * signed_lots * point_value AS value
    FROM held LEFT JOIN security_master USING (security_code)
)
SELECT business_date, account_number, currency, count(*) AS line_count, count(*) - count(value) AS unvalued_count,
       sum(value) AS unrealised_pl
FROM valued
GROUP BY ALL
