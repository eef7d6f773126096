-- Receipts with NULL warehouse filled from their latest placement.
WITH latest AS (
  SELECT receipt_id, warehouse_id FROM (
    SELECT receipt_id, warehouse_id,
           row_number() OVER (PARTITION BY receipt_id ORDER BY decided_at DESC, warehouse_id) AS rn
    FROM placements)
  WHERE rn = 1
)
SELECT r.receipt_id, r.product_id, r.quantity, r.received_on,
       COALESCE(r.warehouse_id, l.warehouse_id) AS warehouse_id
FROM receipts r LEFT JOIN latest l ON l.receipt_id = r.receipt_id
