-- Each company row with its tax key, and its address in comparable form.
SELECT
    *,
    regexp_replace(coalesce(ma_so_thue, ''), '[\t-\r\x{85}\pZ]+', '', 'g') AS bare_code,
    CASE WHEN lower(bare_code) NOT IN ('', 'nan') THEN bare_code END AS mst,
    lower(trim(regexp_replace(nfc_normalize(coalesce(dia_chi, '')), '[\t-\r\x{85}\pZ]+', ' ', 'g'))) AS address
FROM company_rows
