-- Unlinked lots matched to purchases of equal product, quantity and cost created within 10 seconds.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
u AS (SELECT id, product_id, coalesce(quantity_in, quantity) AS q_in, unit_cost, created_at
      FROM stock_lots WHERE source_transaction_id IS NULL),
c AS (SELECT u.id AS lot_id, t.id AS tx_id
      FROM u JOIN t ON t.type = 'purchase' AND t.product_id = u.product_id AND t.quantity = u.q_in
                   AND t.unit_price = u.unit_cost
                   AND abs(epoch_us(u.created_at) - epoch_us(t.created_at)) <= 10000000),
cc AS (SELECT lot_id, tx_id, count(*) OVER (PARTITION BY lot_id) AS per_lot,
              count(*) OVER (PARTITION BY tx_id) AS per_tx FROM c),
pick AS (SELECT lot_id, CAST(count(*) AS INTEGER) AS candidates,
                max(CASE WHEN per_lot = 1 AND per_tx = 1 THEN tx_id END) AS transaction_id
         FROM cc GROUP BY lot_id),
taken AS (SELECT DISTINCT source_transaction_id FROM stock_lots WHERE source_transaction_id IS NOT NULL)
SELECT u.id AS lot_id, CAST(coalesce(p.candidates, 0) AS INTEGER) AS candidates, p.transaction_id,
       CASE WHEN p.transaction_id IS NOT NULL AND tk.source_transaction_id IS NOT NULL THEN 'conflict'
            WHEN p.transaction_id IS NOT NULL THEN 'linked'
            WHEN coalesce(p.candidates, 0) > 0 THEN 'ambiguous' ELSE 'none' END AS status
FROM u LEFT JOIN pick p ON p.lot_id = u.id LEFT JOIN taken tk ON tk.source_transaction_id = p.transaction_id
