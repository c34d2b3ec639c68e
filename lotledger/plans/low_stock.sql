-- Active products whose stock is at or below their reorder level (including products without lots).
WITH lots AS (
    SELECT *, coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem,
           coalesce(carrying_unit_cost, unit_cost) AS carry
    FROM stock_lots),
acc AS (SELECT * FROM lots WHERE q_in > 0 AND q_rem >= 0 AND q_rem <= q_in AND unit_cost > 0
                                AND carry >= 0 AND carry <= unit_cost),
open_lots AS (SELECT * FROM acc WHERE q_rem > 0),
st AS (SELECT product_id, sum(q_rem) AS stock FROM open_lots GROUP BY product_id)
SELECT p.id AS product_id, p.name, p.category, p.unit, p.reorder_level,
       CAST(coalesce(st.stock, 0) AS DECIMAL(24,3)) AS stock
FROM products p LEFT JOIN st ON st.product_id = p.id
WHERE p.is_active AND coalesce(st.stock, 0) <= p.reorder_level
