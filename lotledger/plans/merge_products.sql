-- Products that stay once twins (same name and unit but for case and outer spaces) are merged, with all they hold.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
k AS (SELECT id, CASE WHEN trim(name) = '' THEN id ELSE first_value(id) OVER (
          PARTITION BY lower(trim(name)), lower(trim(unit)) ORDER BY is_active DESC, created_at, id) END AS stays
      FROM products),
lots AS (SELECT *, coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem,
                coalesce(carrying_unit_cost, unit_cost) AS carry
         FROM stock_lots),
s AS (SELECT k.stays, sum(q_rem) AS stock, sum(q_rem * carry) AS value FROM lots JOIN k ON k.id = lots.product_id
      WHERE q_in > 0 AND q_rem >= 0 AND q_rem <= q_in AND unit_cost > 0 AND carry >= 0 AND carry <= unit_cost GROUP BY 1),
n AS (SELECT k.stays, count(*) AS transactions FROM t JOIN k ON k.id = t.product_id GROUP BY 1),
g AS (SELECT stays, count(*) - 1 AS merged FROM k GROUP BY 1)
SELECT g.stays AS product_id, g.merged, CAST(coalesce(s.stock, 0) AS DECIMAL(24,3)) AS stock,
       CAST(coalesce(s.value, 0) AS DECIMAL(38,5)) AS value, coalesce(n.transactions, 0) AS transactions
FROM g LEFT JOIN s USING (stays) LEFT JOIN n USING (stays)
