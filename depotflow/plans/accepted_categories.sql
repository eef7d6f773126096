-- One row per (warehouse, accepted category): delete [ ] " ', split on commas,
-- strip Unicode white space, lower-case, drop empty pieces.
WITH accepted AS (
  SELECT DISTINCT warehouse_id, category FROM (
    SELECT warehouse_id,
           lower(regexp_replace(piece, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS category
    FROM (SELECT warehouse_id,
                 unnest(string_split(translate(categories, '[]"''', ''), ',')) AS piece
          FROM warehouses)
  ) WHERE category <> ''
)
SELECT warehouse_id, category FROM accepted
