-- Constraint violations of every cleaned listing, in column order.
WITH s AS (SELECT DISTINCT * FROM listing_snapshots),
l AS (
  SELECT search_date, search_id, search_terms, keywords, category, name,
         unnest(range(len(data)))::INTEGER AS position, unnest(data) AS x
  FROM s
),
k AS (SELECT * FROM l WHERE (x.condition IS NOT DISTINCT FROM 'new') AND NOT coalesce(len(list_filter(keywords, lambda k: regexp_matches(lower(x.title), k))) > 0, false) AND NOT coalesce(x.shipping_free AND x.price < CAST(8000 AS DOUBLE), false) AND NOT coalesce(x.installments_rate = CAST(0 AS DOUBLE), false)),
b AS (
  SELECT search_date, search_id, count(*) AS n, median(x.price) AS median, stddev_samp(x.price) AS stddev
  FROM k GROUP BY search_date, search_id
),
c AS (
  SELECT k.x.id AS id, k.x.title AS title, k.x.price AS price, k.x.seller_id AS seller_id,
         k.search_date, k.search_terms, k.category AS product_category, k.name AS product_name
  FROM k JOIN b USING (search_date, search_id)
  WHERE NOT coalesce(abs(k.x.price - b.median) > 2 * b.stddev * (1 + 1e-9), false)
)
SELECT id, search_date, product_category, product_name,
  list_filter([
    CASE WHEN id IS NULL THEN 'id_null' END,
    CASE WHEN length(id) > 50 THEN 'id_too_long' END,
    CASE WHEN title IS NULL THEN 'title_null' END,
    CASE WHEN length(title) > 256 THEN 'title_too_long' END,
    CASE WHEN price IS NULL THEN 'price_null' END,
    CASE WHEN seller_id IS NULL THEN 'seller_id_null' END,
    CASE WHEN length(seller_id) > 50 THEN 'seller_id_too_long' END,
    CASE WHEN search_date IS NULL THEN 'search_date_null' END,
    CASE WHEN search_terms IS NULL THEN 'search_terms_null' END,
    CASE WHEN length(search_terms) > 256 THEN 'search_terms_too_long' END,
    CASE WHEN product_category IS NULL THEN 'product_category_null' END,
    CASE WHEN length(product_category) > 50 THEN 'product_category_too_long' END,
    CASE WHEN product_name IS NULL THEN 'product_name_null' END,
    CASE WHEN length(product_name) > 100 THEN 'product_name_too_long' END
  ], lambda v: v IS NOT NULL) AS violations
FROM c
