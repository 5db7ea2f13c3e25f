SELECT mst, row_number() OVER (ORDER BY min(row_id)) AS position, min(row_id) AS first_row_id, count(*) AS n_rows
FROM {{cleaned_company_rows}}
WHERE mst IS NOT NULL
GROUP BY mst
