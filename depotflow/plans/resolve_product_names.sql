-- Extracted names with their number of exact matches among products.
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
used AS (SELECT product_name, COUNT(*) AS documents FROM fields
         WHERE readable AND product_name IS NOT NULL GROUP BY product_name)
SELECT u.product_name, CAST(COALESCE(n.matches, 0) AS BIGINT) AS matches,
       CASE WHEN n.matches = 1 THEN n.pid END AS product_id,
       CASE WHEN n.matches IS NULL THEN 'UNKNOWN_PRODUCT'
            WHEN n.matches > 1 THEN 'AMBIGUOUS_PRODUCT'
            WHEN n.pid = 0 THEN 'ZERO_PRODUCT_ID'
            ELSE 'RESOLVED' END AS outcome,
       u.documents
FROM used u LEFT JOIN names n ON n.name = u.product_name
