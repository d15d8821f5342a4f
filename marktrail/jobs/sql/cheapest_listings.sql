-- Every stored listing offered at its product's lowest price of the day.
SELECT DISTINCT p.search_date, p.product_category, p.product_name, p.price, p.id, p.title, p.seller_id
FROM products_filtered p
JOIN (
  SELECT search_date, product_category, product_name, min(price) AS price
  FROM products_filtered GROUP BY search_date, product_category, product_name
) m USING (search_date, product_category, product_name, price)
