-- Receipts and units per outcome of an assignment run.
WITH accepted AS (
  SELECT DISTINCT warehouse_id, category FROM (
    SELECT warehouse_id,
           lower(regexp_replace(piece, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS category
    FROM (SELECT warehouse_id,
                 unnest(string_split(translate(categories, '[]"''', ''), ',')) AS piece
          FROM warehouses)
  ) WHERE category <> ''
),
cand AS (
  SELECT r.receipt_id, r.product_id, a.warehouse_id, r.quantity AS q,
         CAST(COALESCE(i.quantity, 0) AS BIGINT) AS s,
         CAST(COALESCE(c.max_units, 0) AS BIGINT) AS m
  FROM receipts r
  JOIN products p ON p.product_id = r.product_id
  JOIN accepted a ON a.category = lower(p.category)
  LEFT JOIN capacities c ON c.product_id = r.product_id AND c.warehouse_id = a.warehouse_id
  LEFT JOIN inventory i ON i.product_id = r.product_id AND i.warehouse_id = a.warehouse_id
  WHERE r.warehouse_id IS NULL
),
checked AS (
  SELECT *,
         CASE WHEN q IS NULL THEN ['INVALID_QUANTITY']
              ELSE list_filter([
                CASE WHEN m > 0 AND (CAST(s AS DOUBLE) + q) / m > 0.95::DOUBLE THEN 'HIGH_OCCUPANCY' END,
                CASE WHEN m > 0 AND m - s < q THEN 'INSUFFICIENT_SPACE' END,
                CASE WHEN m <= 0 AND q > 0 THEN 'CAPACITY_UNDEFINED' END], lambda x: x IS NOT NULL)
         END AS reasons
  FROM cand
),
per_receipt AS (
  SELECT r.receipt_id, r.quantity,
         CASE WHEN p.product_id IS NULL OR p.category IS NULL OR p.category = '' THEN 'NO_CATEGORY'
              WHEN NOT EXISTS (SELECT 1 FROM checked k WHERE k.receipt_id = r.receipt_id)
                   THEN 'NO_ELIGIBLE_WAREHOUSE'
              WHEN r.quantity IS NULL THEN 'INVALID_QUANTITY'
              WHEN NOT EXISTS (SELECT 1 FROM checked k
                               WHERE k.receipt_id = r.receipt_id AND len(k.reasons) = 0)
                   THEN 'NO_CAPACITY'
              ELSE 'ASSIGNED' END AS status
  FROM receipts r LEFT JOIN products p ON p.product_id = r.product_id
  WHERE r.warehouse_id IS NULL
)
SELECT status, COUNT(*) AS receipts, CAST(SUM(quantity) AS BIGINT) AS units
FROM per_receipt GROUP BY status
