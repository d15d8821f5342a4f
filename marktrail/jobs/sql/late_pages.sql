-- Distinct stored pages fetched more than a day after their search date.
SELECT search_date, search_id, page_offset, status, fetched_at,
       CAST(CAST(fetched_at AS DATE) - search_date AS INTEGER) AS days_late
FROM (SELECT DISTINCT * FROM search_pages)
WHERE CAST(fetched_at AS DATE) - search_date > 1
