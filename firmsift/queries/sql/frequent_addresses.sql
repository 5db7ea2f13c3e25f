SELECT address, count(DISTINCT mst) AS approx_companies
FROM {{cleaned_company_rows}}
WHERE address <> ''
GROUP BY address
QUALIFY approx_companies >= greatest(3, 0.002 * sum(approx_companies) OVER ())
