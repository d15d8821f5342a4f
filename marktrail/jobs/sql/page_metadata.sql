-- Paging metadata of every successfully fetched page.
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY search_date, search_id, page_offset ORDER BY fetched_at,
      (site_id IS NULL)::INT + (query IS NULL)::INT + (paging IS NULL)::INT + (results IS NULL)::INT,
      coalesce(len(results), 0) DESC) AS rn
    FROM search_pages WHERE status = 200
  ) WHERE rn = 1
)
SELECT search_date, search_id, page_offset, site_id, query, paging.total AS total,
       paging.primary_results AS primary_results, CAST(coalesce(len(results), 0) AS INTEGER) AS results_count
FROM p
