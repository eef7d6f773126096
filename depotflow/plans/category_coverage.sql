-- Per lower-cased product category: products, accepting warehouses, pending work.
WITH accepted AS (
  SELECT DISTINCT warehouse_id, category FROM (
    SELECT warehouse_id,
           lower(regexp_replace(piece, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS category
    FROM (SELECT warehouse_id,
                 unnest(string_split(translate(categories, '[]"''', ''), ',')) AS piece
          FROM warehouses)
  ) WHERE category <> ''
),
pend AS (
  SELECT product_id, COUNT(*) AS n, SUM(quantity) AS q
  FROM receipts WHERE warehouse_id IS NULL GROUP BY product_id
)
SELECT g.category_key, g.products,
       CAST((SELECT COUNT(DISTINCT a.warehouse_id) FROM accepted a
             WHERE a.category = g.category_key) AS BIGINT) AS warehouses,
       g.pending_receipts, g.pending_units
FROM (
  SELECT lower(p.category) AS category_key, COUNT(*) AS products,
         CAST(COALESCE(SUM(pend.n), 0) AS BIGINT) AS pending_receipts,
         CAST(COALESCE(SUM(pend.q), 0) AS BIGINT) AS pending_units
  FROM products p LEFT JOIN pend ON pend.product_id = p.product_id
  GROUP BY lower(p.category)
) g
