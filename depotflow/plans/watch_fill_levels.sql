-- Pending receipts by the warehouse of their latest decision, against stock and capacity.
WITH in_force AS (
  SELECT receipt_id, warehouse_id FROM placements
  QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY decided_at DESC, warehouse_id) = 1
), planned AS (
  SELECT d.warehouse_id, r.product_id, count(*) AS planned_receipts, CAST(coalesce(sum(r.quantity), 0) AS BIGINT) AS planned_units
  FROM receipts r JOIN in_force d USING (receipt_id)
  WHERE r.warehouse_id IS NULL GROUP BY ALL
)
SELECT p.warehouse_id, p.product_id, planned_receipts, planned_units,
       coalesce(i.quantity, 0) AS stock, coalesce(c.max_units, 0) AS max_units,
       CASE WHEN coalesce(c.max_units, 0) > 0 THEN (coalesce(i.quantity, 0) + planned_units) / CAST(c.max_units AS DOUBLE) > 0.95
            ELSE planned_units > 0 END AS over_limit
FROM planned p
LEFT JOIN capacities c ON c.warehouse_id = p.warehouse_id AND c.product_id = p.product_id
LEFT JOIN inventory i ON i.warehouse_id = p.warehouse_id AND i.product_id = p.product_id
