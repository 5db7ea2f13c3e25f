SELECT
    row_id,
    nullif(trim(regexp_replace(
        nfc_normalize(COLUMNS(['ten_tieng_viet', 'ten_tieng_anh', 'dia_chi', 'nguoi_dai_dien'])),
        '[\t-\r\x{85}\pZ]+', ' ', 'g')), '') AS "\0",
    nullif(address, '') AS address_key,
    mst
FROM {{cleaned_company_rows}}
