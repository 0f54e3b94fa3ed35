WITH days AS (SELECT DISTINCT quoted_at::DATE AS day FROM market_quotes WHERE isodow(quoted_at) < 6),
scope AS (SELECT * FROM security_master WHERE product_code IN ('BON', 'EQT')),
latest AS (
    SELECT day, ticker, field_name, field_value AS text,
           CASE WHEN regexp_full_match(field_value, '-?[0-9]{1,12}(\.[0-9]{1,6})?') THEN field_value END AS number
    FROM days JOIN market_quotes ON quoted_at <= day + INTERVAL 19 HOUR
    QUALIFY row_number() OVER (PARTITION BY day, ticker, field_name ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT * FROM security_prices
WHERE price_date NOT IN (SELECT day FROM days) OR security_code NOT IN (SELECT security_code FROM scope)
UNION ALL
SELECT security_code, day, number::DECIMAL(18, 6), 0, 'MKT', NULL
FROM scope JOIN latest USING (ticker)
WHERE field_name = 'PX_LAST' AND number IS NOT NULL
