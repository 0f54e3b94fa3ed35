WITH book AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM fills
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
steps AS (
    SELECT *, (sum(signed_lots) OVER (PARTITION BY account_number, security_code ORDER BY executed_at, fill_id))::BIGINT
              AS position_lots
    FROM book
)
SELECT fill_id, account_number, security_code, position_lots,
       CASE WHEN position_lots - signed_lots = 0 THEN 'open'
            WHEN position_lots = 0 THEN 'close'
            WHEN sign(position_lots) <> sign(position_lots - signed_lots) THEN 'flip'
            WHEN abs(position_lots) > abs(position_lots - signed_lots) THEN 'increase'
            ELSE 'reduce' END AS effect
FROM steps
