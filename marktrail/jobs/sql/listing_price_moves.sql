-- Each stored listing's lowest price per day against its previous day seen.
WITH d AS (
  SELECT product_category, product_name, id, search_date, min(price) AS price
  FROM products_filtered GROUP BY product_category, product_name, id, search_date
),
m AS (
  SELECT *,
         lag(search_date) OVER (PARTITION BY product_category, product_name, id ORDER BY search_date) AS previous_date,
         lag(price) OVER (PARTITION BY product_category, product_name, id ORDER BY search_date) AS previous_price
  FROM d
)
SELECT search_date, product_category, product_name, id, price, previous_date, previous_price,
       CASE WHEN previous_price <> 0 THEN (price - previous_price) / previous_price END AS change
FROM m
