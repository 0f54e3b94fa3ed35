WITH judged AS (
    SELECT broker_code, date_trunc('month', business_date)::DATE AS month_start, f.fill_id IS NOT NULL AS is_known,
           is_known AND business_date <> trade_date AS wrong_date,
           is_known AND t.account_number IS DISTINCT FROM f.account_number AS wrong_account,
           is_known AND t.price IS DISTINCT FROM f.price AS wrong_price
    FROM (SELECT DISTINCT * FROM broker_trades) t
    LEFT JOIN (SELECT DISTINCT * FROM fills) f ON f.fill_id = t.fill_id
)
SELECT broker_code, month_start, count(*) AS line_count, count(*) FILTER (NOT is_known) AS orphan_count,
       count(*) FILTER (wrong_date) AS wrong_date_count, count(*) FILTER (wrong_account) AS wrong_account_count,
       count(*) FILTER (wrong_price) AS wrong_price_count,
       count(*) FILTER (is_known AND NOT (wrong_date OR wrong_account OR wrong_price)) / count(*) AS clean_share
FROM judged
GROUP BY ALL
