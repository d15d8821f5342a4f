-- Product-days whose stored statistics differ from a recomputation, or exist on one side only.
WITH r AS (
  SELECT search_date, product_category, product_name, count(*) AS c, avg(price) AS mean,
         CAST(median(price) AS DOUBLE) AS median, min(price) AS min
  FROM products_filtered GROUP BY ALL
),
j AS (
  SELECT coalesce(s.search_date, r.search_date) AS search_date,
         coalesce(s.product_category, r.product_category) AS product_category,
         coalesce(s.product_name, r.product_name) AS product_name,
         s.search_date IS NOT NULL AS has_s, r.search_date IS NOT NULL AS has_r,
         CAST(s.count AS BIGINT) AS stored_count, r.c AS recomputed_count,
         s.count = r.c
           AND abs(s.mean - r.mean) <= 1e-9 * greatest(abs(s.mean), abs(r.mean))
           AND abs(s.median - r.median) <= 1e-9 * greatest(abs(s.median), abs(r.median))
           AND abs(s.min - r.min) <= 1e-9 * greatest(abs(s.min), abs(r.min)) AS same
  FROM price_analysis s FULL OUTER JOIN r
    ON s.search_date = r.search_date AND s.product_category = r.product_category
   AND s.product_name = r.product_name
)
SELECT search_date, product_category, product_name,
       CASE WHEN NOT has_r THEN 'only_stored' WHEN NOT has_s THEN 'only_recomputed' ELSE 'differs' END AS status,
       stored_count, recomputed_count
FROM j
WHERE NOT (has_s AND has_r AND same)
