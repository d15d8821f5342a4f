-- Offsets each search needs per day, with the request text.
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
plan AS (
  SELECT search_date, search_id, CAST(unnest(range(0, last_offset + 1, 50)) AS INTEGER) AS page_offset FROM first
)
SELECT plan.search_date, plan.search_id, plan.page_offset, replace(w.search_terms, ' ', '%20') AS request_query
FROM plan LEFT JOIN watchlist w USING (search_id)
