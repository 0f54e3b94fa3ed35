WITH book AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM fills
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
lines AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM broker_trades
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
ours AS (
    SELECT fill_id, trade_date AS business_date, account_number, security_code, side, lots, price,
           row_number() OVER (PARTITION BY trade_date, account_number, security_code, side, lots, price
                              ORDER BY fill_id) AS turn
    FROM book
),
theirs AS (
    SELECT trade_id, business_date, account_number, security_code, side, lots, price,
           row_number() OVER (PARTITION BY business_date, account_number, security_code, side, lots, price
                              ORDER BY trade_id) AS turn
    FROM lines
)
SELECT fill_id, trade_id, business_date, account_number, security_code, side, lots, price,
       CASE WHEN fill_id IS NULL THEN 'broker_only' WHEN trade_id IS NULL THEN 'book_only' ELSE 'matched' END AS status
FROM ours FULL JOIN theirs USING (business_date, account_number, security_code, side, lots, price, turn)
