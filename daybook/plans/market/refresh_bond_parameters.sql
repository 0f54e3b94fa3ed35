WITH days AS (SELECT DISTINCT quoted_at::DATE AS day FROM market_quotes WHERE isodow(quoted_at) < 6),
grid AS (
    SELECT security_code, ticker, unnest((SELECT list(day) FROM days)) AS day
    FROM security_master
    WHERE product_code IN ('BON', 'EQT')
),
latest AS (
    SELECT day, ticker, field_name, field_value AS text,
           CASE WHEN regexp_full_match(field_value, '-?[0-9]{1,12}(\.[0-9]{1,6})?') THEN field_value END AS number
    FROM days JOIN market_quotes ON quoted_at <= day + INTERVAL 19 HOUR
    QUALIFY row_number() OVER (PARTITION BY day, ticker, field_name ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT day AS run_date, security_code, ticker,
       max(text) FILTER (field_name = 'ACCRUED_BASIS') AS accrued_basis,
       (max(number) FILTER (field_name = 'DAYS_ACC' AND number NOT LIKE '%.%'))::BIGINT AS days_acc,
       (max(number) FILTER (field_name = 'PX_LAST'))::DOUBLE AS px_last,
       (max(number) FILTER (field_name = 'TKT_ACCRUED'))::DOUBLE AS tkt_accrued,
       (max(number) FILTER (field_name = 'INT_ACC'))::DOUBLE / 100 AS int_acc
FROM grid LEFT JOIN latest USING (day, ticker)
GROUP BY ALL
