SELECT ticker, field_name, quote_id, quoted_at, field_value
FROM market_quotes
QUALIFY row_number() OVER (PARTITION BY ticker, field_name ORDER BY quoted_at DESC, quote_id DESC) = 1
