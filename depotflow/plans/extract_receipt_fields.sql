-- First match of each labelled field on page one of readable inbox documents.
-- Digits: this check covers ASCII, Arabic-Indic and Extended Arabic-Indic.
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
)
SELECT path, product_name, quantity, date_text FROM fields WHERE readable
