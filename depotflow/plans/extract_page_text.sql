-- Page-one text of each inbox document; unreadable when pages is NULL or empty.
WITH inbox AS (
  SELECT path, size_bytes, modified_at, pages FROM receipt_docs
  WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) = '/data/inbox' AND suffix(path, '.pdf')
)
SELECT path, CASE WHEN len(pages) > 0 THEN pages[1] END AS text,
       COALESCE(len(pages), 0) > 0 AS readable
FROM inbox
