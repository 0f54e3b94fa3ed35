WITH prices AS (
    SELECT DISTINCT quote_id, ticker, quoted_at, TRY_CAST(field_value AS DECIMAL(18, 6)) AS price
    FROM market_quotes
    WHERE field_name = 'PX_LAST' AND regexp_full_match(field_value, '-?[0-9]{1,12}(\.[0-9]{1,6})?')
),
history AS (
    SELECT *, list(price) OVER (PARTITION BY ticker ORDER BY quoted_at, quote_id
                                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent
    FROM prices
)
SELECT quote_id, ticker, quoted_at, price, list_sort(recent)[3] AS recent_median
FROM history
WHERE len(recent) = 5 AND 5 * abs(price::DECIMAL(38, 6) - recent_median) > abs(recent_median)
