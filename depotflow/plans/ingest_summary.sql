-- Documents per ingest status, with units over inserted documents.
WITH inbox AS (
  SELECT path, size_bytes, modified_at, pages FROM receipt_docs
  WHERE regexp_extract(path, '^(.*)/[^/]*$', 1) = '/data/inbox' AND suffix(path, '.pdf')
),
pages1 AS (
  SELECT path, pages[1] AS text, COALESCE(len(pages), 0) > 0 AS readable FROM inbox
),
fields AS (
  SELECT path, readable,
         NULLIF(regexp_replace(regexp_extract(text, 'Producto:[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(.+)', 1),
                               '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS product_name,
         TRY_CAST(translate(NULLIF(regexp_extract(text, 'Cantidad:[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(\p{Nd}+)', 1), ''),
                            '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789') AS BIGINT) AS quantity,
         NULLIF(regexp_extract(text, 'Fecha de Ingreso:[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(\p{Nd}{2}-\p{Nd}{2}-\p{Nd}{4})', 1), '')
           AS date_text
  FROM pages1
),
names AS (SELECT name, COUNT(*) AS matches, MIN(product_id) AS pid FROM products GROUP BY name),
dated AS (
  SELECT f.*, n.matches, n.pid,
         CAST(try_strptime(translate(f.date_text, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'),
                           '%d-%m-%Y') AS DATE) AS d
  FROM fields f LEFT JOIN names n ON n.name = f.product_name
),
statuses AS (
  SELECT path,
         CASE WHEN NOT readable THEN 'UNREADABLE'
              WHEN product_name IS NULL OR quantity IS NULL OR quantity = 0 OR date_text IS NULL
                THEN 'INCOMPLETE'
              WHEN matches IS NULL THEN 'UNKNOWN_PRODUCT'
              WHEN matches > 1 THEN 'AMBIGUOUS_PRODUCT'
              WHEN pid = 0 THEN 'ZERO_PRODUCT_ID'
              WHEN d IS NULL OR year(d) < 1 THEN 'BAD_DATE'
              ELSE 'INSERTED' END AS status,
         quantity
  FROM dated
)
SELECT status, COUNT(*) AS documents,
       CAST(SUM(CASE WHEN status = 'INSERTED' THEN quantity END) AS BIGINT) AS units
FROM statuses GROUP BY status
