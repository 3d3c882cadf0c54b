WITH words AS (
    SELECT spelling, regexp_replace(word, '\P{Latin}', '', 'g') AS latin,
           regexp_replace(word, '\P{Cyrillic}', '', 'g') AS cyrillic
    FROM (SELECT DISTINCT spelling, unnest(regexp_extract_all(spelling, '[\p{L}\p{M}]+')) AS word FROM lookup_values)
), disguised AS (
    -- The letters that look the same in both alphabets.
    FROM words WHERE regexp_full_match(latin, '[ABCEHKMOPTXaceopxy]+') AND length(latin) <= length(cyrillic)
                  OR regexp_full_match(cyrillic, '[АВСЕНКМОРТХасеорху]+') AND length(cyrillic) <= length(latin)
)
SELECT lookup_name, spelling, count(*) AS row_count FROM lookup_values SEMI JOIN disguised USING (spelling) GROUP BY ALL
