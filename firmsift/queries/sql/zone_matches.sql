-- The addresses that lie in an industrial zone, with the number of keywords that say so.
SELECT address, count(*) AS n_keywords
FROM {{zone_keywords}}
WHERE hit
GROUP BY address
