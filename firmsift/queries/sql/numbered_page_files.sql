-- The files named page_<number>.csv, with that number.
SELECT *, TRY_CAST(regexp_extract(file_name, '\d+') AS INTEGER) AS page_no
FROM page_files
WHERE regexp_full_match(file_name, 'page_\d{1,9}\.csv')
