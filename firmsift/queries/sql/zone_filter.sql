SELECT row_id, ten_tieng_viet, ma_so_thue, dia_chi
FROM {{cleaned_company_rows}}
JOIN {{zone_matches}} USING (address)
