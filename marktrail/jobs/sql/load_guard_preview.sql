-- Per incoming cleaned date: row count and whether the listing history already holds it.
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
  SELECT k.search_date
  FROM k JOIN b USING (search_date, search_id)
  WHERE NOT coalesce(abs(k.x.price - b.median) > 2 * b.stddev * (1 + 1e-9), false)
),
inc AS (SELECT search_date, count(*) AS incoming_rows FROM c GROUP BY search_date),
st AS (SELECT search_date, count(*) AS stored_rows FROM products_filtered GROUP BY search_date)
SELECT inc.search_date, incoming_rows, st.stored_rows IS NOT NULL AS already_loaded,
       coalesce(st.stored_rows, 0) AS stored_rows
FROM inc LEFT JOIN st USING (search_date)
