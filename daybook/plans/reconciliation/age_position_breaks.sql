WITH book AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM fills
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
held AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM broker_positions
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
snapshots AS (
    SELECT day, row_number() OVER (ORDER BY day) AS day_no, lag(day) OVER (ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT business_date AS day FROM broker_positions)
),
ours AS (
    SELECT day AS business_date, account_number, security_code, sum(signed_lots)::BIGINT AS lots
    FROM snapshots JOIN book ON trade_date <= day GROUP BY ALL
),
theirs AS (
    SELECT business_date, account_number, security_code, sum(signed_lots)::BIGINT AS lots FROM held GROUP BY ALL
),
compared AS (
    SELECT business_date, account_number, security_code, coalesce(ours.lots, 0) AS book_lots,
           coalesce(theirs.lots, 0) AS broker_lots, book_lots - broker_lots AS difference
    FROM ours FULL JOIN theirs USING (business_date, account_number, security_code)
),
breaks AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY account_number, security_code ORDER BY day) AS episode
    FROM compared JOIN snapshots ON day = business_date
    WHERE difference <> 0
)
SELECT account_number, security_code, min(day) AS first_date, max(day) AS last_date, count(*) AS snapshot_days,
       max(abs(difference)) AS peak_lots, arg_max(difference, day) AS last_difference,
       max(day) = (SELECT max(day) FROM snapshots) AS is_open
FROM breaks
GROUP BY account_number, security_code, episode
