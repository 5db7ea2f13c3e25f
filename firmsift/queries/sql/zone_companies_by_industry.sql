WITH in_zones AS (
    SELECT
        mst,
        lower(trim(nfc_normalize(split_part(dia_chi, ',', -1)))) AS province,
        count(*) OVER (PARTITION BY province) AS n_in_province
    FROM {{company_master}}
    WHERE lower(nfc_normalize(dia_chi)) IN (SELECT address FROM {{zone_matches}})
),
codes AS (
    SELECT DISTINCT mst, regexp_extract(unnest(string_split(industry_codes, '; ')), '^(\d+) - ', 1) AS code
    FROM lookup_store
)
SELECT province, coalesce(code, '') AS industry_code, count(*) AS n_companies, count(*) / n_in_province AS share
FROM in_zones
LEFT JOIN codes ON codes.mst = in_zones.mst AND code <> ''
GROUP BY province, industry_code, n_in_province
