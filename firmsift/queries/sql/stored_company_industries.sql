-- The company-industry table as far as the store gives it, without any new lookup.
WITH pieces AS (
    SELECT
        mst,
        lower(trim(regexp_replace(nfc_normalize(coalesce(industry, '')), '[\t-\r\x{85}\pZ]+', ' ', 'g'))) AS main,
        string_split(regexp_replace(industry_codes, '; ([0-9]+ - )', chr(0) || '\1', 'g'), chr(0)) AS listed,
        unnest(listed) AS piece,
        generate_subscripts(listed, 1) AS place
    FROM lookup_store
    WHERE mst IN (SELECT mst FROM {{cleaned_company_rows}})
),
entries AS (
    SELECT
        mst,
        main,
        regexp_extract(piece, '^([0-9]+) - ', 1) AS code,
        min(place) AS place,
        trim(regexp_replace(nfc_normalize(arg_min(piece, place)[length(code) + 4:]), '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS name
    FROM pieces
    WHERE code <> ''
    GROUP BY mst, main, code
),
catalogue AS (
    SELECT code, first(name ORDER BY n DESC, name) AS catalog_name, CAST(sum(n) AS BIGINT) AS n_companies
    FROM (SELECT code, name, count(*) AS n FROM entries GROUP BY code, name)
    GROUP BY code
)
SELECT
    mst,
    code,
    row_number() OVER (PARTITION BY mst ORDER BY place) AS position,
    name,
    catalog_name,
    n_companies,
    main <> '' AND main IN (lower(name), lower(catalog_name)) AS is_main
FROM entries
JOIN catalogue USING (code)
