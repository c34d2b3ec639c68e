-- Order requests as numbered lines inheriting the order's fields; malformed orders as one line 0.
WITH o AS (SELECT DISTINCT ON (request_id) * FROM order_requests ORDER BY request_id),
m AS (SELECT *, items IS NULL OR len(items) < 1 OR len(items) > 30
                OR len(list_filter(items, lambda x: x IS NULL)) > 0 AS bad FROM o)
SELECT request_id AS group_id, CAST(u.i AS INTEGER) AS line_no, kind, posted_at,
       items[u.i].product_id AS product_id, items[u.i].new_product IS NOT NULL AS has_new_product,
       items[u.i].quantity AS quantity, items[u.i].unit_cost AS unit_cost, items[u.i].target_margin AS target_margin,
       CASE WHEN kind = 'purchase' THEN supplier END AS supplier,
       CASE WHEN kind = 'sale' THEN CAST(coalesce(vat_rate, 0) AS DECIMAL(6,5)) END AS vat_rate,
       false AS rejected
FROM m, (SELECT unnest(range(1, 31)) AS i) u
WHERE NOT bad AND u.i <= len(items)
UNION ALL
SELECT request_id, 0, kind, posted_at, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true FROM m WHERE bad
