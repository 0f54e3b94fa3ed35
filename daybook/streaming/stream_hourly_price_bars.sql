WITH prices AS (
    SELECT DISTINCT quote_id, ticker, quoted_at, TRY_CAST(field_value AS DECIMAL(18, 6)) AS price
    FROM market_quotes
    WHERE field_name = 'PX_LAST' AND regexp_full_match(field_value, '-?[0-9]{1,12}(\.[0-9]{1,6})?')
)
SELECT ticker, date_trunc('hour', quoted_at) AS hour_start, first(price ORDER BY quoted_at, quote_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY quoted_at, quote_id) AS close_price,
       count(*) AS quote_count
FROM prices
GROUP BY ALL
