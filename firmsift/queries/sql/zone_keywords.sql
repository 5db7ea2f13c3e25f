-- Each distinct address with each industrial-zone keyword, and whether it has that keyword.
UNPIVOT (
    SELECT
        address,
        regexp_matches(address, 'c[oô]ng\s*nghi[ẹeệ]p') AS cong_nghiep,
        regexp_matches(address, 'khu\s*ch[ếe]\s*xu[ấa]t') AS khu_che_xuat,
        regexp_matches(address, 'khu\s*kinh\s*t[ếe]') AS khu_kinh_te,
        regexp_matches(address, 'khu\s*c[oô]ng\s*ngh[eệ]') AS khu_cong_nghe,
        regexp_matches(address, '(^|[^\pL\pN_])kcn($|[^\pL\pN_])') AS kcn,
        regexp_matches(address, '(^|[^\pL\pN_])kcnc($|[^\pL\pN_])') AS kcnc,
        regexp_matches(address, '(^|[^\pL\pN_])ccn($|[^\pL\pN_])') AS ccn,
        regexp_matches(address, '(^|[^\pL\pN_])kcx($|[^\pL\pN_])') AS kcx,
        regexp_matches(address, '(^|[^\pL\pN_])cn($|[^\pL\pN_])') AS cn,
        regexp_matches(address, '(^|[^\pL\pN_])khu\s*cn($|[^\pL\pN_])') AS khu_cn,
        regexp_matches(address, '(^|[^\pL\pN_])industrial\s*park($|[^\pL\pN_])') AS industrial_park
    FROM (SELECT address FROM {{cleaned_company_rows}} UNION SELECT '')
) ON COLUMNS(* EXCLUDE address) INTO NAME keyword VALUE hit
