WITH priced AS (SELECT security_code, price_date, max(rate) AS rate FROM security_prices WHERE rate > 0 GROUP BY ALL),
runs AS (
    SELECT *, max(price_date) OVER (PARTITION BY security_code) AS latest,
           row_number() OVER (PARTITION BY security_code ORDER BY price_date)
           - row_number() OVER (PARTITION BY security_code, rate ORDER BY price_date) AS run
    FROM priced
)
SELECT security_code, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS priced_days,
       rate, max(price_date) = latest AS is_ongoing
FROM runs
GROUP BY security_code, rate, run, latest
HAVING count(*) >= 5
