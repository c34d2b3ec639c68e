-- Sale order lines priced against current stock at their own margin, with and without VAT.
WITH lots AS (SELECT *, coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem,
                     coalesce(carrying_unit_cost, unit_cost) AS carry FROM stock_lots),
open_lots AS (SELECT * FROM lots WHERE q_in > 0 AND q_rem >= 0 AND q_rem <= q_in AND unit_cost > 0
                                   AND carry >= 0 AND carry <= unit_cost AND q_rem > 0),
nx AS (SELECT product_id, arg_min(carry, (purchase_date, created_at, id)) AS fifo FROM open_lots GROUP BY 1),
o AS (SELECT DISTINCT ON (request_id) * FROM order_requests ORDER BY request_id),
m AS (SELECT * FROM o WHERE kind = 'sale' AND NOT (items IS NULL OR len(items) < 1 OR len(items) > 30
                                                   OR len(list_filter(items, lambda x: x IS NULL)) > 0)),
ln AS (SELECT request_id AS group_id, CAST(u.i AS INTEGER) AS line_no, items[u.i].product_id AS product_id,
              items[u.i].quantity AS quantity, items[u.i].target_margin AS tm,
              CAST(coalesce(vat_rate, 0) AS DECIMAL(6,5)) AS vat_rate
       FROM m, (SELECT unnest(range(1, 31)) AS i) u WHERE u.i <= len(items)),
b AS (SELECT ln.*, pr.selling_price_override AS fixed, coalesce(nx.fifo, 0) AS fifo,
             CASE WHEN ln.tm IS NULL OR ln.tm = 0 THEN 0.4 ELSE ln.tm END AS mm
      FROM ln JOIN products pr ON pr.id = ln.product_id AND pr.is_active LEFT JOIN nx ON nx.product_id = ln.product_id),
pr AS (SELECT *, CAST(coalesce(fixed, CASE WHEN mm >= 1 THEN 0
            ELSE 100 * ((CAST(round(fifo * 100) AS HUGEINT) * 100 + 100 * CAST(round((1 - mm) * 10000) AS HUGEINT) - 1)
                        // (100 * CAST(round((1 - mm) * 10000) AS HUGEINT))) END) AS DECIMAL(16,2)) AS unit_price
       FROM b)
SELECT group_id, line_no, product_id, CASE WHEN fixed IS NOT NULL THEN 'fixed' ELSE 'suggested' END AS price_mode,
       unit_price, CAST(round(unit_price * quantity, 2) AS DECIMAL(16,2)) AS subtotal,
       CAST(round(unit_price * quantity, 2) + round(round(unit_price * quantity, 2) * vat_rate, 2) AS DECIMAL(16,2)) AS with_vat
FROM pr
