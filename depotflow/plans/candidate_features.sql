-- Features of each (product, eligible warehouse) pair of pending receipts.
WITH accepted AS (
  SELECT DISTINCT warehouse_id, category FROM (
    SELECT warehouse_id,
           lower(regexp_replace(piece, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS category
    FROM (SELECT warehouse_id,
                 unnest(string_split(translate(categories, '[]"''', ''), ',')) AS piece
          FROM warehouses)
  ) WHERE category <> ''
),
pairs AS (
  SELECT DISTINCT r.product_id, a.warehouse_id
  FROM receipts r
  JOIN products p ON p.product_id = r.product_id
  JOIN accepted a ON a.category = lower(p.category)
  WHERE r.warehouse_id IS NULL
)
SELECT x.product_id, x.warehouse_id, p.category, w.categories,
       CAST(COALESCE(c.max_units, 0) AS BIGINT) AS max_units,
       CAST(COALESCE(c.min_units, 0) AS BIGINT) AS min_units,
       CAST(COALESCE(i.quantity, 0) AS BIGINT) AS stock,
       CAST(COALESCE((SELECT SUM(s.quantity) FROM sales_history s
                      WHERE s.product_id = x.product_id AND s.warehouse_id = x.warehouse_id), 0)
            AS BIGINT) AS units_sold
FROM pairs x
JOIN products p ON p.product_id = x.product_id
JOIN warehouses w ON w.warehouse_id = x.warehouse_id
LEFT JOIN capacities c ON c.product_id = x.product_id AND c.warehouse_id = x.warehouse_id
LEFT JOIN inventory i ON i.product_id = x.product_id AND i.warehouse_id = x.warehouse_id
