SELECT page_no, file_id, source_dir, file_name, modified_at, count(*) OVER (PARTITION BY page_no) AS n_versions
FROM {{numbered_page_files}}
QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY modified_at DESC, source_dir, file_name) = 1
