-- Surplus and room of each product laid out in rows, the largest first; overlapping parts are transfers.
WITH accepted AS (
  SELECT DISTINCT warehouse_id, category FROM (
    SELECT warehouse_id,
           lower(regexp_replace(piece, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS category
    FROM (SELECT warehouse_id,
                 unnest(string_split(translate(categories, '[]"''', ''), ',')) AS piece
          FROM warehouses)
  ) WHERE category <> ''
), over_limit AS (
  SELECT c.product_id, c.warehouse_id, coalesce(i.quantity, 0) - c.max_units * 95 // 100 AS units
  FROM capacities c LEFT JOIN inventory i USING (product_id, warehouse_id)
  WHERE c.max_units > 0
), giving AS (
  SELECT product_id, warehouse_id, units,
         sum(units) OVER (PARTITION BY product_id ORDER BY units DESC, warehouse_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM over_limit WHERE units > 0
), taking AS (
  SELECT product_id, warehouse_id, -units AS units,
         sum(-units) OVER (PARTITION BY product_id ORDER BY units, warehouse_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM over_limit o WHERE units < 0 AND EXISTS (
    SELECT 1 FROM products p JOIN accepted a ON a.category = lower(p.category)
    WHERE p.product_id = o.product_id AND a.warehouse_id = o.warehouse_id)
)
SELECT g.product_id, g.warehouse_id AS from_warehouse_id, t.warehouse_id AS to_warehouse_id,
       CAST(least(g.upto, t.upto) - greatest(g.upto - g.units, t.upto - t.units) AS BIGINT) AS units
FROM giving g JOIN taking t ON t.product_id = g.product_id
 AND t.upto > g.upto - g.units AND g.upto > t.upto - t.units
