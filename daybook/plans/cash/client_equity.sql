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
),
held AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM broker_positions
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
valued AS (
    SELECT *, (settlement_price::DECIMAL(38, 6) - trade_price) * signed_lots * point_value AS value
    FROM held LEFT JOIN security_master USING (security_code)
),
holdings AS (
    SELECT business_date, account_number, currency, true AS is_cash, arg_max(amount, balance_date) AS amount,
           0 AS unvalued
    FROM (SELECT DISTINCT business_date FROM broker_positions) JOIN balances ON balance_date <= business_date
    GROUP BY ALL
    UNION ALL
    SELECT business_date, account_number, currency, false, sum(value), count(*) - count(value) FROM valued GROUP BY ALL
),
rates AS (
    SELECT business_date, currency, ticker, price::DOUBLE AS rate
    FROM (SELECT DISTINCT business_date, currency, unnest(['USD' || currency, currency || 'USD']) AS pair FROM holdings)
    JOIN prices ON ticker = pair || ' Curncy' AND price > 0 AND quoted_at::DATE <= business_date
    QUALIFY row_number() OVER (PARTITION BY business_date, currency ORDER BY quoted_at DESC, quote_id DESC) = 1
),
converted AS (
    SELECT *, CASE WHEN currency = 'USD' THEN amount::DOUBLE
                   WHEN ticker = 'USD' || currency || ' Curncy' THEN amount::DOUBLE / rate
                   ELSE amount::DOUBLE * rate END AS usd
    FROM holdings LEFT JOIN rates USING (business_date, currency)
)
SELECT business_date, account_number, coalesce(sum(usd) FILTER (is_cash), 0) AS cash_usd,
       coalesce(sum(usd) FILTER (NOT is_cash), 0) AS unrealised_usd, coalesce(sum(usd), 0) AS equity_usd,
       (sum(unvalued) + count(*) FILTER (amount IS NOT NULL AND usd IS NULL))::BIGINT AS unvalued_count
FROM converted
GROUP BY ALL
