-- Search dates stored in each history table with their row counts.
SELECT 'products_filtered' AS table_name, search_date, count(*) AS rows FROM products_filtered GROUP BY search_date
UNION ALL
SELECT 'price_analysis', search_date, count(*) FROM price_analysis GROUP BY search_date
