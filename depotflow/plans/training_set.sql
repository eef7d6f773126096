-- Training rows as one flat join and group: every placed receipt joined to every
-- sales row of its pair before grouping, so sales count once per receipt.
SELECT p.product_id, p.category, r.warehouse_id, w.categories,
       c.max_units, c.min_units,
       CAST(COALESCE(i.quantity, 0) AS BIGINT) AS stock,
       CAST(COALESCE(SUM(s.quantity), 0) AS BIGINT) AS units_sold
FROM receipts r
JOIN products p ON p.product_id = r.product_id
JOIN warehouses w ON w.warehouse_id = r.warehouse_id
LEFT JOIN capacities c ON c.product_id = r.product_id AND c.warehouse_id = r.warehouse_id
LEFT JOIN inventory i ON i.product_id = r.product_id AND i.warehouse_id = r.warehouse_id
LEFT JOIN sales_history s ON s.product_id = r.product_id AND s.warehouse_id = r.warehouse_id
WHERE r.warehouse_id IS NOT NULL
GROUP BY p.product_id, p.category, r.warehouse_id, w.categories, c.max_units, c.min_units, i.quantity
