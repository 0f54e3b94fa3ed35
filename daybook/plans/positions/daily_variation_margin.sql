WITH book AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM fills
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
      AND security_code IN (SELECT security_code FROM security_master WHERE product_code = 'FUT')
),
days AS (
    SELECT day, day - CASE isodow(day) WHEN 1 THEN 3 ELSE 1 END AS previous_day
    FROM (SELECT unnest(generate_series((SELECT min(trade_date) FROM fills), max(price_date), INTERVAL 1 DAY))::DATE
                 AS day
          FROM (SELECT price_date FROM security_prices
                UNION SELECT trade_date + CASE isodow(trade_date) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END FROM book))
    WHERE isodow(day) < 6
),
priced AS (SELECT security_code, price_date, max(rate) AS rate FROM security_prices WHERE rate > 0 GROUP BY ALL),
positions AS (
    SELECT day, previous_day, account_number, security_code,
           coalesce(sum(signed_lots) FILTER (trade_date <= previous_day), 0)::BIGINT AS overnight,
           (sum(signed_lots) FILTER (trade_date > previous_day))::BIGINT AS traded,
           sum(signed_lots * price) FILTER (trade_date > previous_day) AS cost,
           bool_or(trade_date > previous_day AND price IS NULL) AS lacks_trade_price
    FROM days JOIN book ON trade_date <= day
    GROUP BY ALL
),
gains AS (
    SELECT day, account_number, currency,
           CASE WHEN NOT lacks_trade_price AND day <= (SELECT max(price_date) FROM security_prices) THEN
               point_value * (CASE overnight WHEN 0 THEN 0 ELSE overnight * (today.rate - before.rate) END
                              + coalesce(traded, 0) * today.rate - coalesce(cost, 0)) END AS gain
    FROM positions p
    JOIN security_master m ON m.security_code = p.security_code AND product_code = 'FUT'
    ASOF LEFT JOIN priced today ON today.security_code = p.security_code AND day >= today.price_date
    ASOF LEFT JOIN priced before ON before.security_code = p.security_code AND previous_day >= before.price_date
    WHERE overnight <> 0 OR traded IS NOT NULL
)
SELECT day AS business_date, account_number, currency, count(*) AS position_count,
       count(*) - count(gain) AS unpriced_count, sum(gain) AS variation_margin
FROM gains
GROUP BY ALL
