WITH dates AS (
    SELECT
        row_id,
        trim(regexp_replace(coalesce(ngay_cap, ''), '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS written,
        CASE
            WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN try_strptime(written, '%d/%m/%Y')
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN try_strptime(written, '%Y-%m-%d')
        END AS parsed
    FROM company_rows
)
SELECT
    row_id,
    ends_with(written, '02/2026') AS kept,
    CASE WHEN year(parsed) >= 1900 THEN CAST(parsed AS DATE) END AS issue_date,
    CASE
        WHEN kept AND issue_date IS NOT NULL THEN 'confirmed'
        WHEN kept THEN 'doubtful'
        WHEN strftime(issue_date, '%m/%Y') = '02/2026' THEN 'missed'
        ELSE 'other'
    END AS verdict
FROM dates
