-- Opening lots conformed to the current layout with sorted rule codes.
WITH l AS (
    SELECT id, coalesce(quantity_in, quantity) AS q_in, coalesce(quantity_remaining, quantity_on_hand) AS q_rem,
           unit_cost, coalesce(carrying_unit_cost, unit_cost) AS carry
    FROM stock_lots),
r AS (SELECT *, list_filter([
        CASE WHEN carry < 0 OR carry > unit_cost THEN 'bad_carrying' END,
        CASE WHEN unit_cost <= 0 THEN 'bad_cost' END,
        CASE WHEN q_in <= 0 THEN 'bad_quantity_in' END,
        CASE WHEN q_rem < 0 OR q_rem > q_in THEN 'bad_remaining' END,
        CASE WHEN q_in IS NULL THEN 'missing_quantity_in' END,
        CASE WHEN q_rem IS NULL THEN 'missing_remaining' END], lambda x: x IS NOT NULL) AS reasons
      FROM l)
SELECT id AS lot_id, q_in AS quantity_in, q_rem AS quantity_remaining, carry AS carrying_unit_cost,
       len(reasons) > 0 AS rejected, reasons
FROM r
