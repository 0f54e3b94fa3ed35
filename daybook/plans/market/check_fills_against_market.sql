WITH prices AS (
    SELECT DISTINCT quote_id, ticker, quoted_at, TRY_CAST(field_value AS DECIMAL(18, 6)) AS price
    FROM market_quotes
    WHERE field_name = 'PX_LAST' AND regexp_full_match(field_value, '-?[0-9]{1,12}(\.[0-9]{1,6})?')
)
SELECT fill_id, f.price, q.price AS market_price, quoted_at,
       CASE WHEN q.price IS NULL THEN 'no_quote'
            WHEN 100 * abs(f.price::DECIMAL(38, 6) - q.price) > q.price THEN 'off_market'
            ELSE 'ok' END AS status
FROM fills f
LEFT JOIN security_master m USING (security_code)
LEFT JOIN (SELECT * FROM prices WHERE price > 0) q
    ON q.ticker = m.ticker AND quoted_at <= executed_at AND quoted_at >= executed_at - INTERVAL 24 HOUR
WHERE f.price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fill_id ORDER BY quoted_at DESC, quote_id DESC) = 1
