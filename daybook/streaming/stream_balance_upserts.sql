SELECT account_number, currency, balance_date, balance_id, amount, loaded_at, count(*) OVER versions AS version_count
FROM cash_balances
WHERE account_number IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
WINDOW versions AS (PARTITION BY account_number, currency, balance_date)
QUALIFY row_number() OVER (versions ORDER BY loaded_at DESC, balance_id DESC) = 1
