-- Sizes of a run: pending receipts, training rows, classes and the 80/20 split.
WITH t AS (
  SELECT COUNT(*) AS training_rows, COUNT(DISTINCT r.warehouse_id) AS classes
  FROM (SELECT DISTINCT product_id, warehouse_id FROM receipts WHERE warehouse_id IS NOT NULL) r
  JOIN products p ON p.product_id = r.product_id
  JOIN warehouses w ON w.warehouse_id = r.warehouse_id
)
SELECT (SELECT COUNT(*) FROM receipts WHERE warehouse_id IS NULL) AS pending_receipts,
       training_rows, classes,
       training_rows - CAST(ceil(0.2 * training_rows) AS BIGINT) AS train_rows,
       CAST(ceil(0.2 * training_rows) AS BIGINT) AS test_rows
FROM t
