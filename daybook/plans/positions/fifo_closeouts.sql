WITH book AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM fills
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
single_lots AS (
    SELECT *, row_number() OVER (PARTITION BY account_number, security_code, side
                                 ORDER BY executed_at, fill_id) AS lot_no
    FROM (SELECT * EXCLUDE (memo), unnest(range(lots)) FROM book WHERE price IS NOT NULL)
),
pairs AS (
    SELECT b.fill_id AS buy_fill_id, s.fill_id AS sell_fill_id, account_number, security_code,
           greatest(b.trade_date, s.trade_date) AS close_date, count(*) AS lots,
           b.price AS long_price, s.price AS short_price
    FROM single_lots b JOIN single_lots s USING (account_number, security_code, lot_no)
    WHERE b.side = 'B' AND s.side = 'S'
    GROUP BY ALL
)
SELECT pairs.*, (short_price::DECIMAL(38, 6) - long_price) * lots * point_value AS realised_pl
FROM pairs LEFT JOIN security_master USING (security_code)
