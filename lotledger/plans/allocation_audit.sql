-- Posted sales whose allocation trail disagrees with their quantity, cost or lots.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
s AS (SELECT * FROM t WHERE type = 'sale'),
l AS (SELECT DISTINCT ON (id) id, product_id FROM stock_lots ORDER BY id),
e AS (SELECT s.id, s.product_id AS sale_product, unnest(s.fifo_allocations) AS a FROM s),
agg AS (SELECT e.id, sum(e.a.quantity) AS q, sum(e.a.quantity * e.a.carrying_unit_cost) AS c,
               bool_or(l.id IS NULL) AS unknown,
               bool_or(l.id IS NOT NULL AND l.product_id IS DISTINCT FROM e.sale_product) AS foreign_lot,
               bool_or(e.a.carrying_unit_cost > e.a.unit_cost) AS above
        FROM e LEFT JOIN l ON l.id = e.a.batch_id GROUP BY e.id),
r AS (SELECT s.id, s.product_id, list_filter([
          CASE WHEN coalesce(agg.above, false) THEN 'carrying_above_cost' END,
          CASE WHEN round(coalesce(agg.c, 0), 2) <> s.cogs THEN 'cost_mismatch' END,
          CASE WHEN coalesce(len(s.fifo_allocations), 0) = 0 THEN 'empty_trail' END,
          CASE WHEN coalesce(agg.foreign_lot, false) THEN 'foreign_lot' END,
          CASE WHEN coalesce(len(s.fifo_allocations), 0) = 0 OR coalesce(agg.q, 0) <> s.quantity THEN 'quantity_mismatch' END,
          CASE WHEN coalesce(agg.unknown, false) THEN 'unknown_lot' END], lambda x: x IS NOT NULL) AS problems
      FROM s LEFT JOIN agg ON agg.id = s.id)
SELECT id, product_id, problems FROM r WHERE len(problems) > 0
