WITH routed AS (
    SELECT *, row_number() OVER (PARTITION BY account_number, exchange_number ORDER BY executed_at, fill_id) AS step,
           step - row_number() OVER (PARTITION BY account_number, exchange_number, omnibus_name, route_name
                                     ORDER BY executed_at, fill_id) AS run
    FROM (SELECT DISTINCT * FROM fills)
    WHERE account_number IS NOT NULL AND exchange_number IS NOT NULL AND route_name IS NOT NULL
),
runs AS (
    SELECT account_number, exchange_number, omnibus_name, route_name, run, min(step) AS first_step,
           min(executed_at) AS valid_from, count(*) AS fill_count
    FROM routed
    GROUP BY ALL
)
SELECT account_number, exchange_number, row_number() OVER history AS version_no, omnibus_name, route_name,
       valid_from, lead(valid_from) OVER history AS valid_to, fill_count
FROM runs
WINDOW history AS (PARTITION BY account_number, exchange_number ORDER BY first_step)
