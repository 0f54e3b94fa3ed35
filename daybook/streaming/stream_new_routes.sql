SELECT account_number, exchange_number, omnibus_name, route_name,
       first(fill_id ORDER BY received_at, fill_id) AS first_fill_id, min(received_at) AS first_received_at
FROM fills f
WHERE NOT EXISTS (
    SELECT 1 FROM known_routes k
    WHERE k.account_number IS NOT DISTINCT FROM f.account_number
      AND k.exchange_number IS NOT DISTINCT FROM f.exchange_number
      AND k.omnibus_name IS NOT DISTINCT FROM f.omnibus_name
      AND k.route_name IS NOT DISTINCT FROM f.route_name
)
GROUP BY ALL
