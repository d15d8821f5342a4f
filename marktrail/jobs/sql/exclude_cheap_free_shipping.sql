-- Listings not both free-shipping and priced below 8000.
WITH s AS (SELECT DISTINCT * FROM listing_snapshots),
l AS (
  SELECT search_date, search_id, search_terms, keywords, category, name,
         unnest(range(len(data)))::INTEGER AS position, unnest(data) AS x
  FROM s
)
SELECT search_date, search_id, position, x.id AS id FROM l WHERE NOT coalesce(x.shipping_free AND x.price < CAST(8000 AS DOUBLE), false)
