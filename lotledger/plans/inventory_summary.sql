-- Total carrying value of all open lots, active products and active products at or below reorder level.
WITH lots AS (
    SELECT *, coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem,
           coalesce(carrying_unit_cost, unit_cost) AS carry
    FROM stock_lots),
acc AS (SELECT * FROM lots WHERE q_in > 0 AND q_rem >= 0 AND q_rem <= q_in AND unit_cost > 0
                                AND carry >= 0 AND carry <= unit_cost),
open_lots AS (SELECT * FROM acc WHERE q_rem > 0),
st AS (SELECT product_id, sum(q_rem) AS stock FROM open_lots GROUP BY product_id)
SELECT (SELECT CAST(coalesce(sum(q_rem * carry), 0) AS DECIMAL(38,5)) FROM open_lots) AS inventory_value,
       (SELECT count(*) FROM products WHERE is_active) AS product_count,
       (SELECT count(*) FROM products p LEFT JOIN st ON st.product_id = p.id
        WHERE p.is_active AND coalesce(st.stock, 0) <= p.reorder_level) AS low_stock_count
