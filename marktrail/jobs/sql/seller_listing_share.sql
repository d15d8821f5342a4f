-- Listings, distinct sellers and the largest seller's share per product and day.
WITH per AS (
  SELECT search_date, product_category, product_name, seller_id, count(*) AS n
  FROM products_filtered GROUP BY ALL
)
SELECT search_date, product_category, product_name, sum(n)::BIGINT AS listings,
       count(seller_id) AS sellers, max(n) / sum(n) AS top_share
FROM per GROUP BY search_date, product_category, product_name
