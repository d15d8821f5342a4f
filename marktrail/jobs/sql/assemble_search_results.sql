-- Each search's daily result list: one-page searches cut to the advertised count.
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY search_date, search_id, page_offset ORDER BY fetched_at,
      (site_id IS NULL)::INT + (query IS NULL)::INT + (paging IS NULL)::INT + (results IS NULL)::INT,
      coalesce(len(results), 0) DESC) AS rn
    FROM search_pages WHERE status = 200
  ) WHERE rn = 1
),
first AS (
  SELECT search_date, search_id, coalesce(paging.primary_results, 0) AS n, paging.primary_results AS n_raw,
         CASE WHEN coalesce(paging.primary_results, 0) > 50 THEN (coalesce(paging.primary_results, 0) // 50) * 50 ELSE 0 END AS last_offset
  FROM p WHERE page_offset = 0
),
kept_pages AS (
  SELECT p.search_date, p.search_id, p.page_offset, first.n, p.results,
         coalesce(sum(len(p.results)) OVER (PARTITION BY p.search_date, p.search_id ORDER BY p.page_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM p JOIN first USING (search_date, search_id)
  WHERE p.page_offset <= first.last_offset
),
f AS (
  SELECT search_date, search_id, n, start, unnest(range(len(results))) AS pos, unnest(results) AS r
  FROM kept_pages
)
SELECT search_date, search_id, CAST(start + pos AS INTEGER) AS rank, r.id, r.title, r.condition, r.price, r.installments.rate AS installments_rate, r.seller.id AS seller_id, r.shipping.free_shipping AS shipping_free
FROM f WHERE n > 50 OR pos < n
