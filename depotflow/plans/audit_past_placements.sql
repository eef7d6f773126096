-- Placed receipts with at least one fault, judged by today's tables.
WITH accepted AS (
  SELECT DISTINCT warehouse_id, category FROM (
    SELECT warehouse_id,
           lower(regexp_replace(piece, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS category
    FROM (SELECT warehouse_id,
                 unnest(string_split(translate(categories, '[]"''', ''), ',')) AS piece
          FROM warehouses)
  ) WHERE category <> ''
), judged AS (
  SELECT r.receipt_id, r.product_id, r.warehouse_id, list_filter([
    CASE WHEN r.warehouse_id NOT IN (SELECT warehouse_id FROM warehouses) THEN 'UNKNOWN_WAREHOUSE' END,
    CASE WHEN p.product_id IS NULL THEN 'UNKNOWN_PRODUCT' END,
    CASE WHEN p.product_id IS NOT NULL AND coalesce(p.category, '') = '' THEN 'NO_CATEGORY' END,
    CASE WHEN coalesce(p.category, '') <> '' AND r.warehouse_id IN (SELECT warehouse_id FROM warehouses)
          AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.warehouse_id = r.warehouse_id AND a.category = lower(p.category))
         THEN 'CATEGORY_NOT_ACCEPTED' END,
    CASE WHEN r.quantity > 0
          AND NOT EXISTS (SELECT 1 FROM capacities c WHERE c.warehouse_id = r.warehouse_id AND c.product_id = r.product_id AND c.max_units > 0)
         THEN 'CAPACITY_UNDEFINED' END
  ], lambda x: x IS NOT NULL) AS faults
  FROM receipts r LEFT JOIN products p ON p.product_id = r.product_id
  WHERE r.warehouse_id IS NOT NULL
)
SELECT receipt_id, product_id, warehouse_id, faults FROM judged WHERE len(faults) > 0
