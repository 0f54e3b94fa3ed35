SELECT omnibus_name, route_name, count(DISTINCT coalesce(r.broker_code, o.broker_code)) AS code_count,
       count(DISTINCT fill_id) AS fill_count, count(DISTINCT account_number) AS account_count,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM fills
LEFT JOIN broker_map r ON r.broker_name = route_name
LEFT JOIN broker_map o ON o.broker_name = omnibus_name
GROUP BY ALL
HAVING code_count <> 1
