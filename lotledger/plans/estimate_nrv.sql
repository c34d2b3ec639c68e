-- Proposed NRV (price-list price, selling cost 0) per stocked active product and the change it would post.
WITH lots AS (
    SELECT *, coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem,
           coalesce(carrying_unit_cost, unit_cost) AS carry
    FROM stock_lots),
acc AS (SELECT * FROM lots WHERE q_in > 0 AND q_rem >= 0 AND q_rem <= q_in AND unit_cost > 0
                                AND carry >= 0 AND carry <= unit_cost),
open_lots AS (SELECT * FROM acc WHERE q_rem > 0),
agg AS (SELECT product_id, sum(q_rem) AS stock,
               arg_min(carry, (purchase_date, created_at, id)) AS fifo
        FROM open_lots GROUP BY product_id),
b AS (SELECT p.id AS product_id, p.selling_price_override AS fixed, a.stock, a.fifo,
             CASE WHEN p.target_margin IS NULL OR p.target_margin = 0 THEN 0.4 ELSE p.target_margin END AS m
      FROM products p JOIN agg a ON a.product_id = p.id WHERE p.is_active AND a.stock > 0),
pr AS (SELECT product_id, stock,
              CAST(greatest(coalesce(fixed, CASE WHEN m >= 1 THEN 0
                   ELSE 100 * ((CAST(round(fifo * 100) AS HUGEINT) * 100 + 100 * CAST(round((1 - m) * 10000) AS HUGEINT) - 1)
                               // (100 * CAST(round((1 - m) * 10000) AS HUGEINT))) END), 0) AS DECIMAL(16,2)) AS proposed_nrv
       FROM b)
SELECT pr.product_id, CAST(pr.stock AS DECIMAL(24,3)) AS stock, pr.proposed_nrv,
       CAST(round(sum((least(o.unit_cost, pr.proposed_nrv) - o.carry) * o.q_rem), 2) AS DECIMAL(16,2)) AS effect
FROM pr JOIN open_lots o ON o.product_id = pr.product_id
GROUP BY pr.product_id, pr.stock, pr.proposed_nrv
