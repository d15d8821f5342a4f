-- Every result of every fetched page as one flat listing row.
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY search_date, search_id, page_offset ORDER BY fetched_at,
      (site_id IS NULL)::INT + (query IS NULL)::INT + (paging IS NULL)::INT + (results IS NULL)::INT,
      coalesce(len(results), 0) DESC) AS rn
    FROM search_pages WHERE status = 200
  ) WHERE rn = 1
),
f AS (
  SELECT search_date, search_id, page_offset, unnest(range(len(results)))::INTEGER AS position, unnest(results) AS r
  FROM p
)
SELECT search_date, search_id, page_offset, position, r.id, r.title, r.condition, r.price,
       r.installments.rate AS installments_rate, r.seller.id AS seller_id, r.shipping.free_shipping AS shipping_free
FROM f
