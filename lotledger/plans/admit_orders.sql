-- All-or-nothing order admission: orders walked one by one in (posted_at, request_id) order,
-- carrying the stock of every product as a map; one invalid line refuses an order as invalid,
-- one short product refuses a sale order for stock.
WITH RECURSIVE
o AS (SELECT DISTINCT ON (request_id) * FROM order_requests ORDER BY request_id),
p AS (SELECT id, bool_or(coalesce(is_active, false)) AS active FROM products GROUP BY id),
m AS (SELECT *, items IS NULL OR len(items) < 1 OR len(items) > 30
                OR len(list_filter(items, lambda x: x IS NULL)) > 0 AS malformed FROM o),
ln AS (SELECT m.request_id, m.kind, m.items[u.i] AS it, m.vat_rate, m.description, m.supplier
       FROM m, (SELECT unnest(range(1, 31)) AS i) u WHERE NOT m.malformed AND u.i <= len(m.items)),
lc AS (
    SELECT ln.request_id, ln.it.product_id AS pid, ln.it.quantity AS q,
           (CASE WHEN ln.it.product_id IS NOT NULL THEN coalesce(p.active, false)
                 WHEN ln.kind = 'purchase' THEN ln.it.new_product IS NOT NULL
                                            AND coalesce(length(trim(ln.it.new_product.name)), 0) > 0
                 ELSE false END)
           AND coalesce(ln.it.quantity > 0 AND ln.it.quantity <= 1000000, false)
           AND (ln.kind <> 'purchase' OR coalesce(ln.it.unit_cost > 0 AND ln.it.unit_cost <= 1000000000000, false))
           AND (ln.kind <> 'purchase' OR coalesce(length(trim(ln.supplier)) <= 120, true))
           AND (ln.kind <> 'sale' OR coalesce(ln.it.target_margin > 0 AND ln.it.target_margin < 0.9, false))
           AND (ln.kind <> 'sale' OR (coalesce(ln.vat_rate, 0) >= 0 AND coalesce(ln.vat_rate, 0) <= 1))
           AND (ln.kind <> 'sale' OR coalesce(length(trim(ln.description)) <= 240, true)) AS ok
    FROM ln LEFT JOIN p ON p.id = ln.it.product_id),
okd AS (SELECT request_id, bool_and(ok) AS ok FROM lc GROUP BY request_id),
dem AS (SELECT request_id, list({'pid': pid, 'q': q}) AS demand
        FROM (SELECT request_id, pid, sum(q) AS q FROM lc WHERE pid IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
seq AS (SELECT m.request_id, m.kind, CAST(coalesce(len(m.items), 0) AS INTEGER) AS lines,
               NOT m.malformed AND coalesce(okd.ok, false) AS valid,
               coalesce(dem.demand, []) AS demand,
               row_number() OVER (ORDER BY m.posted_at, m.request_id) AS n
        FROM m LEFT JOIN okd USING (request_id) LEFT JOIN dem USING (request_id)),
lots0 AS (SELECT product_id, coalesce(quantity_in, quantity) AS q_in,
                 coalesce(quantity_remaining, quantity_on_hand) AS q_rem, unit_cost,
                 coalesce(carrying_unit_cost, unit_cost) AS carry FROM stock_lots),
opening AS (SELECT product_id, CAST(sum(q_rem) AS DECIMAL(38,3)) AS s FROM lots0
            WHERE q_in > 0 AND q_rem > 0 AND q_rem <= q_in AND unit_cost > 0 AND carry >= 0 AND carry <= unit_cost
            GROUP BY product_id),
r(n, stock, request_id, kind, lines, admitted, reason) AS (
    SELECT CAST(0 AS BIGINT),
           map_from_entries(coalesce((SELECT list({'k': product_id, 'v': s}) FROM opening),
                                     CAST([] AS STRUCT(k VARCHAR, v DECIMAL(38,3))[]))),
           CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), CAST(NULL AS BOOLEAN),
           CAST(NULL AS VARCHAR)
    UNION ALL
    SELECT s.n,
           CASE WHEN NOT s.valid THEN r.stock
                WHEN s.kind = 'purchase' THEN map_concat(r.stock, map_from_entries(list_transform(s.demand,
                    lambda d: {'k': d.pid, 'v': CAST(coalesce(map_extract_value(r.stock, d.pid), 0) + d.q AS DECIMAL(38,3))})))
                WHEN list_bool_and(list_transform(s.demand, lambda d: d.q <= coalesce(map_extract_value(r.stock, d.pid), 0)))
                THEN map_concat(r.stock, map_from_entries(list_transform(s.demand,
                    lambda d: {'k': d.pid, 'v': CAST(coalesce(map_extract_value(r.stock, d.pid), 0) - d.q AS DECIMAL(38,3))})))
                ELSE r.stock END,
           s.request_id, s.kind, s.lines,
           s.valid AND (s.kind = 'purchase'
                        OR list_bool_and(list_transform(s.demand, lambda d: d.q <= coalesce(map_extract_value(r.stock, d.pid), 0)))),
           CASE WHEN NOT s.valid THEN 'invalid'
                WHEN s.kind = 'sale' AND NOT list_bool_and(list_transform(s.demand,
                     lambda d: d.q <= coalesce(map_extract_value(r.stock, d.pid), 0))) THEN 'short_stock' END
    FROM r JOIN seq s ON s.n = r.n + 1)
SELECT request_id, kind, lines, admitted, reason FROM r WHERE n > 0
