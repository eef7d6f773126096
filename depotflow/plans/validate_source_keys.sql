-- The eight source checks with offending row counts.
WITH checks AS (
  SELECT 'capacities_repeated_pair' AS check_name,
         (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM capacities
                                            GROUP BY warehouse_id, product_id HAVING COUNT(*) > 1))
           AS offending_rows
  UNION ALL
  SELECT 'inventory_repeated_pair',
         (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM inventory
                                            GROUP BY warehouse_id, product_id HAVING COUNT(*) > 1))
  UNION ALL
  SELECT 'receipts_unknown_product',
         (SELECT COUNT(*) FROM receipts r
          WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id))
  UNION ALL
  SELECT 'receipts_unknown_warehouse',
         (SELECT COUNT(*) FROM receipts r WHERE r.warehouse_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM warehouses w WHERE w.warehouse_id = r.warehouse_id))
  UNION ALL
  SELECT 'sales_unknown_warehouse',
         (SELECT COUNT(*) FROM sales_history s
          WHERE NOT EXISTS (SELECT 1 FROM warehouses w WHERE w.warehouse_id = s.warehouse_id))
  UNION ALL
  SELECT 'placements_unknown_receipt',
         (SELECT COUNT(*) FROM placements x
          WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.receipt_id = x.receipt_id))
  UNION ALL
  SELECT 'products_shared_name',
         (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM products
                                            GROUP BY name HAVING COUNT(*) > 1))
  UNION ALL
  SELECT 'receipts_null_quantity',
         (SELECT COUNT(*) FROM receipts WHERE warehouse_id IS NULL AND quantity IS NULL)
)
SELECT check_name, CAST(offending_rows AS BIGINT) AS offending_rows,
       check_name IN ('capacities_repeated_pair', 'inventory_repeated_pair') AND offending_rows > 0
         AS failing
FROM checks
