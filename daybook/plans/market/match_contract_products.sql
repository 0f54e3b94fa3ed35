SELECT security_code, count(underlying_asset) OVER (PARTITION BY security_code) AS match_count,
       underlying_asset, native_code
FROM security_master
LEFT JOIN (SELECT DISTINCT * FROM product_map WHERE underlying_asset <> '')
    ON contains(description, underlying_asset)
WHERE product_code IN ('FUT', 'OPT')
QUALIFY row_number() OVER (
    PARTITION BY security_code ORDER BY length(underlying_asset) DESC, underlying_asset, native_code NULLS LAST
) = 1
