-- Per active product: stock, carrying value and the next FIFO lot's carrying and historical unit cost.
WITH lots AS (
    SELECT *, coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem,
           coalesce(carrying_unit_cost, unit_cost) AS carry
    FROM stock_lots),
acc AS (SELECT * FROM lots WHERE q_in > 0 AND q_rem >= 0 AND q_rem <= q_in AND unit_cost > 0
                                AND carry >= 0 AND carry <= unit_cost),
open_lots AS (SELECT * FROM acc WHERE q_rem > 0),
agg AS (SELECT product_id, sum(q_rem) AS stock, sum(q_rem * carry) AS value,
               arg_min({'id': id, 'carry': carry, 'cost': unit_cost}, (purchase_date, created_at, id)) AS nxt
        FROM open_lots GROUP BY product_id)
SELECT p.id AS product_id, p.name, p.category, p.unit, p.reorder_level,
       CAST(coalesce(a.stock, 0) AS DECIMAL(24,3)) AS stock, CAST(coalesce(a.value, 0) AS DECIMAL(38,5)) AS value,
       a.nxt.id AS next_lot_id, CAST(coalesce(a.nxt.carry, 0) AS DECIMAL(16,2)) AS fifo_unit_cost,
       CAST(coalesce(a.nxt.cost, 0) AS DECIMAL(16,2)) AS historical_unit_cost
FROM products p LEFT JOIN agg a ON a.product_id = p.id
WHERE p.is_active
