-- Results advertised against pages and listings received and kept, per search and day.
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
),
got AS (
  SELECT search_date, search_id, count(*) AS pages_ok, sum(coalesce(len(results), 0)) AS listings_received
  FROM kept_pages GROUP BY ALL
),
kept AS (
  SELECT search_date, search_id, count(*) AS listings_kept FROM f WHERE n > 50 OR pos < n GROUP BY ALL
)
SELECT k.search_date, k.search_id, first.n_raw AS primary_results,
       CAST(CASE WHEN first.n IS NULL THEN 0 ELSE first.last_offset // 50 + 1 END AS BIGINT) AS pages_planned,
       CAST(coalesce(got.pages_ok, 0) AS BIGINT) AS pages_ok,
       CAST(coalesce(got.listings_received, 0) AS BIGINT) AS listings_received,
       CAST(coalesce(kept.listings_kept, 0) AS BIGINT) AS listings_kept
FROM (SELECT DISTINCT search_date, search_id FROM search_pages) k
LEFT JOIN first USING (search_date, search_id)
LEFT JOIN got USING (search_date, search_id)
LEFT JOIN kept USING (search_date, search_id)
