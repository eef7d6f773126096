-- Names held by two or more products, with their ids ascending.
SELECT name, COUNT(*) AS products, list_sort(list(product_id)) AS product_ids
FROM products GROUP BY name HAVING COUNT(*) > 1
