-- Accepted lots in the current layout, with one supplier per name and the purchase behind each.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
lots AS (SELECT *, coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem,
                coalesce(carrying_unit_cost, unit_cost) AS carry
         FROM stock_lots),
acc AS (SELECT * FROM lots WHERE q_in > 0 AND q_rem >= 0 AND q_rem <= q_in AND unit_cost > 0 AND carry >= 0 AND carry <= unit_cost),
m AS (SELECT lower(trim(name)) AS k, arg_min(trim(name), id) AS name FROM suppliers WHERE trim(name) <> '' GROUP BY 1),
names AS (SELECT * FROM m UNION ALL
          SELECT lower(trim(supplier)), min(trim(supplier)) FROM stock_lots
          WHERE trim(supplier) <> '' AND lower(trim(supplier)) NOT IN (SELECT k FROM m) GROUP BY 1),
own AS (SELECT source_transaction_id AS tx, min(id) AS lot FROM acc WHERE source_transaction_id IN (SELECT id FROM t) GROUP BY 1),
near AS (SELECT u.id AS lot, t.id AS tx FROM lots u JOIN t ON t.type = 'purchase' AND t.product_id = u.product_id
             AND t.quantity = u.q_in AND t.unit_price = u.unit_cost AND abs(epoch_us(u.created_at) - epoch_us(t.created_at)) <= 10000000
         WHERE u.source_transaction_id IS NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY lot) AS of_lot, count(*) OVER (PARTITION BY tx) AS of_tx FROM near),
links AS (SELECT lot, tx FROM own UNION ALL
          SELECT lot, tx FROM counted WHERE of_lot = 1 AND of_tx = 1
             AND tx NOT IN (SELECT source_transaction_id FROM stock_lots WHERE source_transaction_id IS NOT NULL))
SELECT acc.id AS lot_id, acc.product_id, names.name AS supplier, acc.purchase_date, q_in AS quantity_in, q_rem AS quantity_remaining,
       acc.unit_cost, carry AS carrying_unit_cost, links.tx AS source_transaction_id
FROM acc LEFT JOIN suppliers s ON s.id = acc.supplier_id
LEFT JOIN names ON names.k = lower(trim(CASE WHEN s.id IS NOT NULL THEN s.name ELSE acc.supplier END))
LEFT JOIN links ON links.lot = acc.id
