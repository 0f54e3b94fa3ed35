WITH lines AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM broker_trades
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
held AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM broker_positions
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
snapshots AS (
    SELECT day, row_number() OVER (ORDER BY day) AS day_no, lag(day) OVER (ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT business_date AS day FROM broker_positions)
),
parts AS (
    SELECT day, account_number, security_code, signed_lots AS opening, 0 AS traded, 0 AS closing
    FROM snapshots JOIN held ON business_date = previous_day
    UNION ALL
    SELECT day, account_number, security_code, 0, signed_lots, 0
    FROM snapshots JOIN lines ON business_date > previous_day AND business_date <= day
    UNION ALL
    SELECT day, account_number, security_code, 0, 0, signed_lots
    FROM snapshots JOIN held ON business_date = day AND day_no > 1
)
SELECT day AS business_date, account_number, security_code, sum(opening)::BIGINT AS opening_lots,
       sum(traded)::BIGINT AS traded_lots, sum(closing)::BIGINT AS closing_lots,
       sum(closing - opening - traded)::BIGINT AS unexplained_lots
FROM parts
GROUP BY ALL
HAVING unexplained_lots <> 0
