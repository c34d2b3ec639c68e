-- Sales that drew on lots whose purchase cost was corrected, at the corrected cost.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
p AS (SELECT *, TRY_CAST(map_extract_value(changes, 'unit_cost') AS DECIMAL(38,10)) AS v FROM ledger_patches
      WHERE target_type = 'transaction'),
c AS (SELECT DISTINCT ON (target_id) target_id, CAST(round(v, 2) AS DECIMAL(16,2)) AS cost FROM p
      WHERE v > 0 AND v <= 1000000000000 AND target_id IN (SELECT id FROM t WHERE type = 'purchase')
      ORDER BY target_id, requested_at DESC, patch_id DESC),
l AS (SELECT stock_lots.id, c.cost FROM stock_lots JOIN c ON c.target_id = source_transaction_id),
e AS (SELECT id, unnest(fifo_allocations) AS a FROM t WHERE type = 'sale'),
n AS (SELECT e.id, count(l.id) AS corrected,
             round(sum(coalesce(a.quantity * CASE WHEN l.id IS NULL OR a.carrying_unit_cost IS NULL THEN a.carrying_unit_cost
                                                  WHEN a.carrying_unit_cost = a.unit_cost THEN l.cost
                                                  ELSE least(a.carrying_unit_cost, l.cost) END, 0)), 2) AS cogs
      FROM e LEFT JOIN l ON l.id = a.batch_id GROUP BY 1)
SELECT t.id AS sale_id, strftime(t.occurred_at::TIMESTAMP + INTERVAL 7 HOUR, '%Y-%m') AS month, t.cogs AS old_cogs,
       CAST(n.cogs AS DECIMAL(38,2)) AS new_cogs, CAST(t.subtotal - n.cogs AS DECIMAL(38,2)) AS new_gross_profit
FROM t JOIN n USING (id) WHERE n.corrected > 0
