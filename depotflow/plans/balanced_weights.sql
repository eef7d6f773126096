-- Class weights N / (k * train_rows) over the training side of the split.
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
),
per_class AS (SELECT warehouse_id, COUNT(*) AS n_c FROM train GROUP BY warehouse_id),
total AS (SELECT SUM(n_c) AS n, (SUM(n_c) + 4) // 5 AS t FROM per_class),
shares AS (
  SELECT p.warehouse_id, p.n_c, (total.t * p.n_c) // total.n AS base,
         (total.t * p.n_c) % total.n AS remainder, total.t
  FROM per_class p, total
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY remainder DESC, warehouse_id) AS place,
         t - SUM(base) OVER () AS missing
  FROM shares
),
quotas AS (
  SELECT warehouse_id, CAST(n_c AS BIGINT) AS rows,
         CAST(base + CASE WHEN place <= missing THEN 1 ELSE 0 END AS BIGINT) AS test_rows
  FROM ranked
),
sides AS (SELECT warehouse_id, rows - test_rows AS train_rows FROM quotas)
SELECT warehouse_id, train_rows,
       CAST((SELECT SUM(train_rows) FROM sides) AS DOUBLE)
         / ((SELECT COUNT(*) FROM sides) * train_rows) AS weight
FROM sides
