-- Documents directly in /data/inbox whose name ends in '.pdf' (case-sensitive).
WITH inbox AS (
  SELECT path, size_bytes, modified_at, pages FROM receipt_docs
  WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) = '/data/inbox' AND suffix(path, '.pdf')
)
SELECT path, size_bytes, modified_at FROM inbox
