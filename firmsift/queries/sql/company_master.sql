WITH spaced AS (
    SELECT
        mst,
        row_id,
        nullif(trim(regexp_replace(
            COLUMNS('ten_tieng_viet|ten_tieng_anh|dia_chi|nguoi_dai_dien|dien_thoai|email|ngay_cap|detail_url'),
            '[\t-\r\x{85}\pZ]+', ' ', 'g')), '') AS "\0"
    FROM {{cleaned_company_rows}}
    WHERE mst IS NOT NULL
)
SELECT
    mst,
    coalesce(arg_max(COLUMNS(* EXCLUDE (mst, row_id)), row_id), '') AS "\0",
    count(*) AS n_rows,
    max(row_id) AS last_row_id
FROM spaced
GROUP BY mst
