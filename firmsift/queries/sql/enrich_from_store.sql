SELECT
    companies.* EXCLUDE (bare_code, mst, address),
    coalesce(industry, '') AS industry,
    coalesce(industry_codes, '') AS industry_codes
FROM {{cleaned_company_rows}} AS companies
LEFT JOIN lookup_store USING (mst)
