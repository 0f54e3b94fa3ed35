WITH RECURSIVE book AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM fills
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
steps AS MATERIALIZED (
    SELECT account_number, security_code, trade_date, lots, signed_lots, price::DOUBLE AS price,
           row_number() OVER (PARTITION BY account_number, security_code
                              ORDER BY trade_date, executed_at, fill_id) AS step
    FROM book
    WHERE price IS NOT NULL
),
states AS (
    SELECT account_number, security_code, trade_date, step, signed_lots AS held, price AS cost FROM steps WHERE step = 1
    UNION ALL
    SELECT s.account_number, s.security_code, s.trade_date, s.step, held + signed_lots,
           CASE WHEN held + signed_lots = 0 THEN NULL
                WHEN sign(held + signed_lots) <> sign(held) THEN price
                WHEN abs(held + signed_lots) > abs(held)
                    THEN (abs(held) * cost + lots * price) / abs(held + signed_lots)
                ELSE cost END
    FROM states p
    JOIN steps s ON s.account_number = p.account_number AND s.security_code = p.security_code AND s.step = p.step + 1
)
SELECT account_number, security_code, trade_date, held AS position_lots, cost AS average_cost
FROM states
QUALIFY row_number() OVER (PARTITION BY account_number, security_code, trade_date ORDER BY step DESC) = 1
