SELECT run_date,
       run_date - CASE isodow(run_date) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END AS business_date,
       business_date + CASE isodow(business_date) WHEN 5 THEN 3 ELSE 1 END AS mail_from,
       mail_from + CASE isodow(mail_from) WHEN 5 THEN 3 ELSE 1 END AS mail_before,
       date_trunc('month', business_date)::DATE AS month_start,
       month(mail_from) <> month(business_date) AS is_month_end,
       run_date - 1 AS fx_date,
       strftime(business_date, '%Y-%m-%d %Y%m%d %d.%m.%Y %d%m%Y %d%m%y %d-%m-%Y %d-%b-%Y') AS name_tokens
FROM (SELECT DISTINCT received_at::DATE AS run_date FROM fills)
