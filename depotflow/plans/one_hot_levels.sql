-- One-hot slots of category (NULL last, shown 'None') and categories (NULL as 'None').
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
SELECT 'category' AS feature, COALESCE(category, 'None') AS level,
       CAST(row_number() OVER (ORDER BY category IS NULL, category) - 1 AS INTEGER) AS slot
FROM (SELECT DISTINCT category FROM train)
UNION ALL
SELECT 'categories', level, CAST(row_number() OVER (ORDER BY level) - 1 AS INTEGER)
FROM (SELECT DISTINCT COALESCE(categories, 'None') AS level FROM train)
