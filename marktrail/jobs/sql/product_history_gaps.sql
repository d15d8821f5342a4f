-- Per product: first and last day with statistics and the calendar days missing between.
SELECT product_category, product_name, min(search_date) AS first_date, max(search_date) AS last_date,
       count(DISTINCT search_date) AS days_present,
       CAST(max(search_date) - min(search_date) + 1 - count(DISTINCT search_date) AS BIGINT) AS days_missing
FROM price_analysis
GROUP BY product_category, product_name
