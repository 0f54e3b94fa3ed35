WITH priced AS (SELECT security_code, price_date, max(rate) AS rate FROM security_prices WHERE rate > 0 GROUP BY ALL),
grid AS (
    SELECT security_code,
           unnest(generate_series(min(price_date), (SELECT max(price_date) FROM security_prices),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM priced
    GROUP BY security_code
)
SELECT g.security_code, day AS price_date, rate, p.price_date AS source_date, (day - p.price_date)::INT AS age_days
FROM grid g ASOF JOIN priced p ON g.security_code = p.security_code AND day >= p.price_date
WHERE isodow(day) < 6
