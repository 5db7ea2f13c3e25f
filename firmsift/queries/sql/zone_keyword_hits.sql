SELECT keyword, count(row_id) FILTER (hit) AS n_rows, count(row_id) FILTER (hit AND n_keywords = 1) AS n_only
FROM {{zone_keywords}}
LEFT JOIN {{zone_matches}} USING (address)
LEFT JOIN {{cleaned_company_rows}} USING (address)
GROUP BY keyword
