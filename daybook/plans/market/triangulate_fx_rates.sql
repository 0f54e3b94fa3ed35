WITH RECURSIVE prices AS (
    SELECT DISTINCT quote_id, ticker, quoted_at, TRY_CAST(field_value AS DECIMAL(18, 6)) AS price
    FROM market_quotes
    WHERE field_name = 'PX_LAST' AND regexp_full_match(field_value, '-?[0-9]{1,12}(\.[0-9]{1,6})?')
),
closes AS (
    SELECT quoted_at::DATE AS rate_date, ticker[:3] AS base, ticker[4:6] AS counter, price::DOUBLE AS rate
    FROM prices
    WHERE price > 0 AND regexp_full_match(ticker, '[A-Z]{6} Curncy')
    QUALIFY row_number() OVER (PARTITION BY rate_date, ticker ORDER BY quoted_at DESC, quote_id DESC) = 1
),
pairs AS (
    SELECT * FROM closes c
    WHERE base <= counter OR NOT EXISTS (
        SELECT 1 FROM closes o WHERE o.rate_date = c.rate_date AND o.base = c.counter AND o.counter = c.base
    )
),
steps AS (SELECT * FROM pairs UNION ALL SELECT rate_date, counter, base, 1 / rate FROM pairs),
chains AS (
    SELECT DISTINCT rate_date, 'USD' AS currency, 0 AS links, 'USD' AS chain, 1::DOUBLE AS per_usd FROM steps
    UNION ALL
    SELECT c.rate_date, counter, links + 1, chain || '>' || counter, per_usd * rate
    FROM chains c JOIN steps s ON s.rate_date = c.rate_date AND base = currency
    WHERE NOT contains(chain, counter)
)
SELECT * FROM chains
WHERE links > 0
QUALIFY row_number() OVER (PARTITION BY rate_date, currency ORDER BY links, chain) = 1
