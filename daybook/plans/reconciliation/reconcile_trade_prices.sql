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
    SELECT trade_date AS business_date, account_number, security_code, side, sum(lots) AS book_lots,
           sum((price::DECIMAL(38, 6) * 1000000)::HUGEINT * lots) AS book_value
    FROM book WHERE price IS NOT NULL GROUP BY ALL
),
theirs AS (
    SELECT business_date, account_number, security_code, side, sum(lots) AS broker_lots,
           sum((price::DECIMAL(38, 6) * 1000000)::HUGEINT * lots) AS broker_value
    FROM lines WHERE price IS NOT NULL GROUP BY ALL
)
SELECT business_date, account_number, security_code, side,
       book_value / (book_lots * 1e6) AS book_price, broker_value / (broker_lots * 1e6) AS broker_price,
       CASE WHEN broker_lots IS NULL THEN 'book_only'
            WHEN book_lots IS NULL THEN 'broker_only'
            WHEN abs(book_value * broker_lots - broker_value * book_lots) > book_lots * broker_lots THEN 'break'
            ELSE 'matched' END AS status
FROM ours FULL JOIN theirs USING (business_date, account_number, security_code, side)
