WITH markers (zone_kind, marker) AS (
    VALUES
        ('kcn', 'khu cong nghiep'), ('kcn', 'khu cn'), ('kcn', 'kcn'), ('kcn', 'industrial park'),
        ('ccn', 'cum cong nghiep'), ('ccn', 'ccn'),
        ('kcx', 'khu che xuat'), ('kcx', 'kcx'),
        ('kkt', 'khu kinh te'),
        ('kcnc', 'khu cong nghe cao'), ('kcnc', 'khu cong nghe'), ('kcnc', 'kcnc')
),
in_zones AS (
    SELECT mst, ten_tieng_viet, dia_chi, replace(strip_accents(lower(dia_chi)), 'đ', 'd') AS folded
    FROM {{company_master}}
    WHERE lower(nfc_normalize(dia_chi)) IN (SELECT address FROM {{zone_matches}})
),
hits AS (
    SELECT
        mst,
        zone_kind,
        regexp_extract(
            ' ' || folded,
            '^(.*?[^\pL\pN_])(' || replace(marker, ' ', ' ?') || ')(?:$|[^\pL\pN_])',
            1) AS before,
        regexp_extract(folded[length(before):], replace(marker, ' ', ' ?')) AS found,
        trim(split_part(folded[length(before) + length(found):], ',', 1), ' ().:-') AS zone_name
    FROM in_zones, markers
    WHERE before <> ''
    QUALIFY row_number() OVER (PARTITION BY mst ORDER BY length(before), length(found) DESC) = 1
),
placed AS (
    SELECT
        mst,
        ten_tieng_viet,
        dia_chi,
        trim(regexp_extract(folded, ',([^,]*)$', 1)) AS province,
        coalesce(zone_kind, '') AS zone_kind,
        coalesce(zone_name, '') AS zone_name
    FROM in_zones
    LEFT JOIN hits USING (mst)
)
SELECT *, count(*) OVER (PARTITION BY province, zone_kind, zone_name) AS n_companies
FROM placed
