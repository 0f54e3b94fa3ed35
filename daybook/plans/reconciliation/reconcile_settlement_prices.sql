WITH ours AS (
    SELECT price_date AS business_date, security_code, min(rate) AS book_low, max(rate) AS book_high
    FROM security_prices JOIN security_master USING (security_code)
    WHERE rate IS NOT NULL AND product_code IN ('FUT', 'OPT')
      AND price_date IN (SELECT business_date FROM broker_positions)
    GROUP BY ALL
),
theirs AS (
    SELECT business_date, security_code, min(settlement_price) AS broker_low, max(settlement_price) AS broker_high
    FROM broker_positions
    WHERE security_code IS NOT NULL AND settlement_price IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN broker_low IS NULL THEN 'book_only'
               WHEN book_low IS NULL THEN 'broker_only'
               WHEN book_low < book_high OR broker_low < broker_high THEN 'conflict'
               WHEN book_high = broker_high THEN 'matched'
               ELSE 'break' END AS status
FROM ours FULL JOIN theirs USING (business_date, security_code)
