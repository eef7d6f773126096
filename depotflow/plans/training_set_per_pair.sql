-- Training rows with the pair's sales counted once.
SELECT p.product_id, p.category, r.warehouse_id, w.categories, c.max_units, c.min_units,
       CAST(COALESCE(i.quantity, 0) AS BIGINT) AS stock,
       CAST(COALESCE((SELECT SUM(s.quantity) FROM sales_history s
                      WHERE s.product_id = p.product_id AND s.warehouse_id = r.warehouse_id), 0)
            AS BIGINT) AS units_sold
FROM (SELECT DISTINCT product_id, warehouse_id FROM receipts WHERE warehouse_id IS NOT NULL) r
JOIN products p ON p.product_id = r.product_id
JOIN warehouses w ON w.warehouse_id = r.warehouse_id
LEFT JOIN capacities c ON c.product_id = r.product_id AND c.warehouse_id = r.warehouse_id
LEFT JOIN inventory i ON i.product_id = r.product_id AND i.warehouse_id = r.warehouse_id
