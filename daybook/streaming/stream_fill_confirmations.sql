WITH book AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM fills
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
lines AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM broker_trades
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
)
SELECT f.fill_id, f.lots, coalesce(sum(t.lots), 0)::BIGINT AS confirmed_lots, max(loaded_at) AS confirmed_at,
       CASE sign(sum(t.lots) - f.lots) WHEN -1 THEN 'partial' WHEN 0 THEN 'confirmed' WHEN 1 THEN 'excess'
                                       ELSE 'unconfirmed' END AS status
FROM book f
LEFT JOIN lines t
    ON t.fill_id = f.fill_id AND loaded_at >= executed_at AND loaded_at <= executed_at + INTERVAL 72 HOUR
GROUP BY f.fill_id, f.lots
