-- Every broken declared rule of the ledger tables, one row per (table, row id, rule).
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
pid AS (SELECT DISTINCT id FROM products), sid AS (SELECT DISTINCT id FROM suppliers), tid AS (SELECT DISTINCT id FROM t),
lots AS (SELECT *, coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem,
                coalesce(carrying_unit_cost, unit_cost) AS carry FROM stock_lots),
dup_src AS (SELECT source_transaction_id FROM stock_lots WHERE source_transaction_id IS NOT NULL
            GROUP BY 1 HAVING count(*) > 1),
dup_sup AS (SELECT lower(trim(name)) AS k FROM suppliers GROUP BY 1 HAVING count(*) > 1),
p AS (SELECT 'products' AS "table", id AS row_id, unnest(list_filter([
          CASE WHEN NOT coalesce(length(trim(name)) BETWEEN 1 AND 120, false) THEN 'name_length' END,
          CASE WHEN NOT coalesce(length(trim(category)) BETWEEN 1 AND 80, false) THEN 'category_length' END,
          CASE WHEN NOT coalesce(length(trim(unit)) BETWEEN 1 AND 30, false) THEN 'unit_length' END,
          CASE WHEN reorder_level < 0 THEN 'reorder_level' END,
          CASE WHEN NOT coalesce(target_margin > 0 AND target_margin < 0.9, false) THEN 'target_margin' END,
          CASE WHEN selling_price_override <= 0 THEN 'price_override' END], lambda x: x IS NOT NULL)) AS rule
      FROM products),
s AS (SELECT 'suppliers', id, unnest(list_filter([
          CASE WHEN NOT coalesce(length(trim(name)) BETWEEN 1 AND 120, false) THEN 'name_length' END,
          CASE WHEN lower(trim(name)) IN (SELECT k FROM dup_sup) THEN 'name_duplicate' END], lambda x: x IS NOT NULL))
      FROM suppliers),
l AS (SELECT 'stock_lots', lots.id, unnest(list_filter([
          CASE WHEN carry < 0 OR carry > unit_cost THEN 'bad_carrying' END,
          CASE WHEN unit_cost <= 0 THEN 'bad_cost' END,
          CASE WHEN q_in <= 0 THEN 'bad_quantity_in' END,
          CASE WHEN q_rem < 0 OR q_rem > q_in THEN 'bad_remaining' END,
          CASE WHEN q_in IS NULL THEN 'missing_quantity_in' END,
          CASE WHEN q_rem IS NULL THEN 'missing_remaining' END,
          CASE WHEN product_id NOT IN (SELECT id FROM pid) OR product_id IS NULL THEN 'product_missing' END,
          CASE WHEN supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT id FROM sid) THEN 'supplier_missing' END,
          CASE WHEN source_transaction_id IS NOT NULL AND source_transaction_id NOT IN (SELECT id FROM tid) THEN 'source_missing' END,
          CASE WHEN source_transaction_id IN (SELECT source_transaction_id FROM dup_src) THEN 'source_duplicate' END],
          lambda x: x IS NOT NULL))
      FROM lots),
x AS (SELECT 'ledger_entries', id, unnest(list_filter([
          CASE WHEN type IS NULL OR type NOT IN ('purchase', 'sale', 'expense', 'adjustment') THEN 'type' END,
          CASE WHEN (type <> 'expense' AND product_id IS NULL) OR (type = 'expense' AND product_id IS NOT NULL) THEN 'product_rule' END,
          CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM pid) THEN 'product_missing' END,
          CASE WHEN NOT coalesce(length(trim(description)) BETWEEN 1 AND 240, false) THEN 'description_length' END,
          CASE WHEN NOT coalesce(quantity > 0, false) THEN 'quantity' END,
          CASE WHEN unit_price < 0 OR subtotal < 0 OR cogs < 0 OR vat_amount < 0 THEN 'negative_amount' END,
          CASE WHEN NOT coalesce(vat_rate >= 0 AND vat_rate <= 1, false) THEN 'vat_rate' END], lambda x: x IS NOT NULL))
      FROM t)
SELECT * FROM p UNION ALL SELECT * FROM s UNION ALL SELECT * FROM l UNION ALL SELECT * FROM x
