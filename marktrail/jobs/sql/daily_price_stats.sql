-- Count, mean, exact median and minimum price per product and day of the listing history.
SELECT search_date, product_category, product_name, count(*) AS count, avg(price) AS mean,
       CAST(median(price) AS DOUBLE) AS median, min(price) AS min
FROM products_filtered
GROUP BY search_date, product_category, product_name
