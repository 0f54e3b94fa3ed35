WITH balances AS (
    SELECT * FROM cash_balances
    WHERE account_number IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_number, currency, balance_date ORDER BY loaded_at DESC, balance_id DESC
    ) = 1
),
prices AS (
    SELECT DISTINCT quote_id, ticker, quoted_at, TRY_CAST(field_value AS DECIMAL(18, 6)) AS price
    FROM market_quotes
    WHERE field_name = 'PX_LAST' AND regexp_full_match(field_value, '-?[0-9]{1,12}(\.[0-9]{1,6})?')
)
SELECT account_number, currency, balance_date, amount,
       CASE WHEN currency = 'USD' THEN amount::DOUBLE
            WHEN ticker = 'USD' || currency || ' Curncy' THEN amount::DOUBLE / price::DOUBLE
            ELSE amount::DOUBLE * price::DOUBLE END AS usd_amount,
       quoted_at AS rate_quoted_at
FROM (SELECT *, unnest(['USD' || currency, currency || 'USD']) || ' Curncy' AS wanted FROM balances)
LEFT JOIN (SELECT * FROM prices WHERE price > 0 AND ticker <> 'USDUSD Curncy')
    ON ticker = wanted AND quoted_at::DATE <= balance_date
QUALIFY row_number() OVER (PARTITION BY balance_id ORDER BY quoted_at DESC NULLS LAST, quote_id DESC) = 1
