WITH days AS (SELECT DISTINCT quoted_at::DATE AS day FROM market_quotes WHERE isodow(quoted_at) < 6),
tickers AS (
    SELECT ticker FROM rate_benchmarks
    EXCEPT (SELECT ticker FROM rate_benchmarks WHERE currency = 'CNY' ORDER BY benchmark_id LIMIT 1)
),
latest AS (
    SELECT day, ticker, field_name, field_value AS text,
           CASE WHEN regexp_full_match(field_value, '-?[0-9]{1,12}(\.[0-9]{1,6})?') THEN field_value END AS number
    FROM days JOIN market_quotes ON quoted_at <= day AND ticker IN (SELECT ticker FROM tickers)
    QUALIFY row_number() OVER (PARTITION BY day, ticker, field_name ORDER BY quoted_at DESC, quote_id DESC) = 1
),
quoted AS (
    SELECT day AS valid_to, ticker, max(text) FILTER (field_name = 'CRNCY') AS currency,
           (max(number) FILTER (field_name = 'PX_LAST'))::DOUBLE / 100 AS interest_rate
    FROM latest
    WHERE field_name IN ('PX_LAST', 'CRNCY')
    GROUP BY ALL
),
rates AS (
    SELECT * FROM quoted UNION ALL SELECT * REPLACE ('CNH' AS currency) FROM quoted WHERE currency = 'CNY'
),
chosen AS (
    SELECT * FROM rates
    WHERE interest_rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency, valid_to ORDER BY ticker) = 1
),
balances AS (
    SELECT * FROM cash_balances
    WHERE account_number IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_number, currency, balance_date ORDER BY loaded_at DESC, balance_id DESC
    ) = 1
),
grid AS (
    SELECT account_number, currency,
           unnest(generate_series(min(balance_date), (SELECT max(balance_date) FROM cash_balances),
                                  INTERVAL 1 DAY))::DATE AS accrual_date
    FROM balances
    GROUP BY account_number, currency
),
accruals AS (
    SELECT accrual_date, g.account_number, g.currency, amount AS balance, interest_rate,
           amount::DOUBLE * interest_rate / 360 AS interest
    FROM grid g
    ASOF JOIN balances b
        ON b.account_number = g.account_number AND b.currency = g.currency AND accrual_date >= balance_date
    ASOF LEFT JOIN chosen c ON c.currency = g.currency AND accrual_date >= valid_to
)
SELECT * FROM accruals
