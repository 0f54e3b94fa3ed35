WITH book AS (
    SELECT DISTINCT *, CASE side WHEN 'B' THEN lots ELSE -lots END AS signed_lots
    FROM fills
    WHERE account_number IS NOT NULL AND security_code IS NOT NULL AND side IN ('B', 'S') AND lots > 0
)
SELECT account_number, security_code, sum(signed_lots)::BIGINT AS net_lots, count(*) AS fill_count,
       max(executed_at) AS last_executed_at, coalesce(abs(sum(signed_lots)) >= report_lots, false) AS is_reportable
FROM book LEFT JOIN security_master USING (security_code)
GROUP BY account_number, security_code, report_lots
