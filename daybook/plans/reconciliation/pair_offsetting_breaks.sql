WITH book AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM fills
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
lines AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM broker_trades
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
),
client AS (
    SELECT trade_date AS business_date, account_number, security_code, sum(signed_lots)::BIGINT AS client_lots
    FROM book GROUP BY ALL
),
broker AS (
    SELECT business_date, account_number, security_code, sum(signed_lots)::BIGINT AS broker_lots
    FROM lines GROUP BY ALL
),
compared AS (
    SELECT *, coalesce(client_lots, 0) - coalesce(broker_lots, 0) AS difference
    FROM client FULL JOIN broker USING (business_date, account_number, security_code)
),
queued AS (
    SELECT *, row_number() OVER (PARTITION BY business_date, security_code, difference ORDER BY account_number) AS turn
    FROM compared
)
SELECT business_date, security_code, s.account_number AS surplus_account, d.account_number AS deficit_account,
       s.difference AS lots
FROM queued s JOIN queued d USING (business_date, security_code, turn)
WHERE s.difference > 0 AND d.difference = -s.difference
