SELECT lookup_name, count(DISTINCT spelling) AS with_case, count(DISTINCT lower(spelling)) AS without_case
FROM lookup_values WHERE spelling IS NOT NULL GROUP BY 1
