-- One dashboard row for local 2024-06-30 with a 7-day chart: today, month to date, inventory
-- totals, the 6-row restock list and the chart.
WITH t AS (SELECT DISTINCT ON (id) * FROM ledger_entries ORDER BY id),
day AS (SELECT * FROM t WHERE occurred_at >= TIMESTAMPTZ '2024-06-29 17:00:00+00'
                           AND occurred_at <  TIMESTAMPTZ '2024-06-30 17:00:00+00'),
mon AS (SELECT * FROM t WHERE occurred_at >= TIMESTAMPTZ '2024-05-31 17:00:00+00'
                           AND occurred_at <  TIMESTAMPTZ '2024-06-30 17:00:00+00'),
today AS (SELECT {'revenue': CAST(coalesce(sum(subtotal) FILTER (WHERE type = 'sale'), 0) AS DECIMAL(26,2)),
                  'cogs': CAST(coalesce(sum(cogs) FILTER (WHERE type = 'sale'), 0) AS DECIMAL(26,2)),
                  'gross_profit': CAST(coalesce(sum(gross_profit) FILTER (WHERE type = 'sale'), 0) AS DECIMAL(26,2)),
                  'expenses': CAST(coalesce(sum(subtotal) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(26,2)),
                  'adjustments': CAST(coalesce(sum(gross_profit) FILTER (WHERE type = 'adjustment'), 0) AS DECIMAL(26,2))} AS today
          FROM day),
month AS (SELECT {'revenue': CAST(coalesce(sum(subtotal) FILTER (WHERE type = 'sale'), 0) AS DECIMAL(26,2)),
                  'cogs': CAST(coalesce(sum(cogs) FILTER (WHERE type = 'sale'), 0) AS DECIMAL(26,2)),
                  'gross_profit': CAST(coalesce(sum(gross_profit) FILTER (WHERE type = 'sale'), 0) AS DECIMAL(26,2)),
                  'expenses': CAST(coalesce(sum(subtotal) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(26,2)),
                  'adjustments': CAST(coalesce(sum(gross_profit) FILTER (WHERE type = 'adjustment'), 0) AS DECIMAL(26,2)),
                  'vat': CAST(coalesce(sum(vat_amount) FILTER (WHERE type = 'sale'), 0) AS DECIMAL(26,2))} AS month
          FROM mon),
lots AS (SELECT *, coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem,
                coalesce(carrying_unit_cost, unit_cost) AS carry FROM stock_lots),
open_lots AS (SELECT * FROM lots WHERE q_in > 0 AND q_rem >= 0 AND q_rem <= q_in AND unit_cost > 0
                                   AND carry >= 0 AND carry <= unit_cost AND q_rem > 0),
st AS (SELECT product_id, sum(q_rem) AS stock FROM open_lots GROUP BY product_id),
pos AS (SELECT p.id, p.name, p.category, p.unit, p.reorder_level, CAST(coalesce(st.stock, 0) AS DECIMAL(24,3)) AS stock
        FROM products p LEFT JOIN st ON st.product_id = p.id WHERE p.is_active),
inv AS (SELECT {'value': (SELECT CAST(coalesce(sum(q_rem * carry), 0) AS DECIMAL(38,5)) FROM open_lots),
                'product_count': (SELECT count(*) FROM pos),
                'low_stock_count': (SELECT count(*) FROM pos WHERE stock <= reorder_level)} AS inventory),
low AS (SELECT coalesce(list({'id': id, 'name': name, 'category': category, 'unit': unit,
                              'reorder_level': reorder_level, 'stock': stock} ORDER BY stock, id), []) AS low_stock
        FROM (SELECT * FROM pos WHERE stock <= reorder_level ORDER BY stock, id LIMIT 6)),
cal AS (SELECT CAST(DATE '2024-06-24' + CAST(i AS INTEGER) AS DATE) AS date FROM range(7) r(i)),
s AS (SELECT DATE '1970-01-01' + CAST(floor((epoch(occurred_at) + 25200) / 86400) AS INTEGER) AS date,
             sum(subtotal) AS revenue, sum(gross_profit) AS gross_profit
      FROM t WHERE type = 'sale' GROUP BY 1),
chart AS (SELECT list({'date': cal.date, 'label': strftime(cal.date, '%d %b'),
                       'revenue': CAST(coalesce(s.revenue, 0) AS DECIMAL(26,2)),
                       'gross_profit': CAST(coalesce(s.gross_profit, 0) AS DECIMAL(26,2))} ORDER BY cal.date) AS chart
          FROM cal LEFT JOIN s USING (date))
SELECT today.today, month.month, inv.inventory, low.low_stock, chart.chart
FROM today, month, inv, low, chart
