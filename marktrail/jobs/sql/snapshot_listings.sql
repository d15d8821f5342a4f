-- Raw listings of the distinct snapshot rows with their search context.
WITH s AS (SELECT DISTINCT * FROM listing_snapshots),
l AS (
  SELECT search_date, search_id, search_terms, keywords, category, name,
         unnest(range(len(data)))::INTEGER AS position, unnest(data) AS x
  FROM s
)
SELECT search_date, search_id, position, x.id, x.title, x.condition, x.price,
       x.installments_rate, x.seller_id, x.shipping_free, search_terms, category, name
FROM l
