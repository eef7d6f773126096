-- Warehouses of the training rows numbered 0..k-1 in ascending numeric order.
SELECT warehouse_id, CAST(row_number() OVER (ORDER BY warehouse_id) - 1 AS INTEGER) AS label
FROM (SELECT DISTINCT r.warehouse_id
      FROM receipts r
      JOIN products p ON p.product_id = r.product_id
      JOIN warehouses w ON w.warehouse_id = r.warehouse_id)
