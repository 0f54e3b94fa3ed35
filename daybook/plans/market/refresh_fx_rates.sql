WITH days AS (SELECT DISTINCT quoted_at::DATE AS day FROM market_quotes WHERE isodow(quoted_at) < 6),
latest AS (
    SELECT day, ticker, field_name, field_value AS text,
           CASE WHEN regexp_full_match(field_value, '-?[0-9]{1,12}(\.[0-9]{1,6})?') THEN field_value END AS number
    FROM days JOIN market_quotes ON quoted_at < day + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY day, ticker, field_name ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT day AS rate_date, 'USD' AS currency_code, replace(ticker[:6], 'USD', '') AS cross_currency_code,
       number::DOUBLE AS rate, format('{:,.2f}', number::DOUBLE) AS rate_text
FROM latest
WHERE field_name = 'PX_LAST' AND number IS NOT NULL AND ticker[7:] = ' Curncy'
  AND ticker[:6] IN ('USDJPY', 'USDAUD', 'USDSGD', 'USDTHB', 'USDCHF', 'USDCNY', 'USDINR', 'USDMYR', 'USDCNH',
                     'EURUSD', 'GBPUSD', 'CADUSD', 'XAUUSD', 'XAGUSD', 'USDRUB', 'USDHKD', 'USDSEK')
