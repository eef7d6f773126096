-- Smallest and largest value of each numeric feature over all training rows.
WITH train AS (
  SELECT r.product_id, p.category, r.warehouse_id, w.categories, c.max_units, c.min_units,
         COALESCE(i.quantity, 0) AS stock,
         r.n * COALESCE((SELECT SUM(s.quantity) FROM sales_history s
                         WHERE s.product_id = r.product_id AND s.warehouse_id = r.warehouse_id), 0)
           AS units_sold
  FROM (SELECT product_id, warehouse_id, COUNT(*) AS n FROM receipts
        WHERE warehouse_id IS NOT NULL GROUP BY product_id, warehouse_id) r
  JOIN products p ON p.product_id = r.product_id
  JOIN warehouses w ON w.warehouse_id = r.warehouse_id
  LEFT JOIN capacities c ON c.product_id = r.product_id AND c.warehouse_id = r.warehouse_id
  LEFT JOIN inventory i ON i.product_id = r.product_id AND i.warehouse_id = r.warehouse_id
)
SELECT 'max_units' AS feature, CAST(MIN(COALESCE(max_units, 0)) AS DOUBLE) AS min_value,
       CAST(MAX(COALESCE(max_units, 0)) AS DOUBLE) AS max_value FROM train
UNION ALL
SELECT 'min_units', CAST(MIN(COALESCE(min_units, 0)) AS DOUBLE),
       CAST(MAX(COALESCE(min_units, 0)) AS DOUBLE) FROM train
UNION ALL
SELECT 'stock', CAST(MIN(stock) AS DOUBLE), CAST(MAX(stock) AS DOUBLE) FROM train
UNION ALL
SELECT 'units_sold', CAST(MIN(units_sold) AS DOUBLE), CAST(MAX(units_sold) AS DOUBLE) FROM train
