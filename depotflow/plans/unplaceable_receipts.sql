-- Pending receipts with no eligible warehouse, and why.
WITH accepted AS (
  SELECT DISTINCT warehouse_id, category FROM (
    SELECT warehouse_id,
           lower(regexp_replace(piece, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS category
    FROM (SELECT warehouse_id,
                 unnest(string_split(translate(categories, '[]"''', ''), ',')) AS piece
          FROM warehouses)
  ) WHERE category <> ''
)
SELECT r.receipt_id, r.product_id, p.category,
       CASE WHEN p.product_id IS NULL OR p.category IS NULL OR p.category = ''
            THEN 'NO_CATEGORY' ELSE 'NO_ELIGIBLE_WAREHOUSE' END AS status
FROM receipts r
LEFT JOIN products p ON p.product_id = r.product_id
WHERE r.warehouse_id IS NULL
  AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.category = lower(p.category))
