SELECT
    row_number() OVER (ORDER BY coalesce(ma_so_thue, ''), coalesce(ten_tieng_viet, ''), row_id) AS row_no,
    coalesce(COLUMNS(* EXCLUDE (row_id, page_source)), '') AS "\0"
FROM company_rows
