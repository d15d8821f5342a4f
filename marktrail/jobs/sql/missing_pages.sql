-- Planned pages without a successful fetch, with attempts and the latest status.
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
),
tries AS (
  SELECT search_date, search_id, page_offset, count(*) AS attempts,
         arg_max(status, (fetched_at, status)) AS last_status
  FROM (SELECT DISTINCT * FROM search_pages) GROUP BY ALL
)
SELECT plan.search_date, plan.search_id, plan.page_offset, coalesce(tries.attempts, 0) AS attempts, tries.last_status
FROM plan
LEFT JOIN tries USING (search_date, search_id, page_offset)
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.search_date = plan.search_date AND p.search_id = plan.search_id
                  AND p.page_offset = plan.page_offset)
