SELECT
    source_dir,
    CAST(lag(page_no, 1, 0) OVER (PARTITION BY source_dir ORDER BY page_no) + 1 AS BIGINT) AS first_page,
    CAST(page_no - 1 AS BIGINT) AS last_page,
    last_page - first_page + 1 AS n_pages
FROM {{numbered_page_files}}
WHERE page_no >= 1 AND file_name = printf('page_%03d.csv', page_no)
QUALIFY n_pages > 0
