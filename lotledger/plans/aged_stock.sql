-- Per product: open stock bought at least 14 days before local 2024-06-30, its value and oldest date.
WITH lots AS (
    SELECT *, coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem,
           coalesce(carrying_unit_cost, unit_cost) AS carry
    FROM stock_lots),
acc AS (SELECT * FROM lots WHERE q_in > 0 AND q_rem >= 0 AND q_rem <= q_in AND unit_cost > 0
                                AND carry >= 0 AND carry <= unit_cost),
open_lots AS (SELECT * FROM acc WHERE q_rem > 0),
p AS (SELECT DISTINCT ON (id) id, name FROM products ORDER BY id),
g AS (SELECT product_id,
             sum(q_rem) FILTER (WHERE DATE '2024-06-30' - purchase_date >= 14) AS aged_quantity,
             sum(q_rem * carry) FILTER (WHERE DATE '2024-06-30' - purchase_date >= 14) AS aged_value,
             min(purchase_date) FILTER (WHERE DATE '2024-06-30' - purchase_date >= 14) AS oldest_purchase_date,
             sum(q_rem) AS stock
      FROM open_lots GROUP BY product_id)
SELECT g.product_id, p.name, CAST(aged_quantity AS DECIMAL(24,3)) AS aged_quantity,
       CAST(aged_value AS DECIMAL(38,5)) AS aged_value, oldest_purchase_date, CAST(stock AS DECIMAL(24,3)) AS stock
FROM g LEFT JOIN p ON p.id = g.product_id
WHERE aged_quantity IS NOT NULL
