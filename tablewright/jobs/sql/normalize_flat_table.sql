WITH named AS (
    SELECT p_partkey, min(trim(p_brand, ' ')) OVER (PARTITION BY lower(trim(p_brand, ' '))) AS brand_name,
           min(trim(p_type, ' ')) OVER (PARTITION BY lower(trim(p_type, ' '))) AS type_name
    FROM part
)
SELECT p_partkey, dense_rank() OVER (ORDER BY brand_name NULLS LAST) AS brand_id, brand_name,
       dense_rank() OVER (ORDER BY type_name NULLS LAST) AS type_id, type_name
FROM named QUALIFY brand_name IS NOT NULL AND type_name IS NOT NULL
