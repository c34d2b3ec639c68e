-- Each lot's supplier id: its own, else found through the normalised free-text name.
WITH k AS (SELECT lower(trim(name)) AS name_key, min(id) AS sid FROM suppliers
           WHERE name IS NOT NULL AND trim(name) <> '' GROUP BY 1),
l AS (SELECT id, supplier_id, CASE WHEN trim(supplier) <> '' THEN lower(trim(supplier)) END AS name_key FROM stock_lots)
SELECT l.id AS lot_id, coalesce(l.supplier_id, k.sid) AS supplier_id,
       CASE WHEN l.supplier_id IS NOT NULL THEN 'own' WHEN k.sid IS NOT NULL THEN 'text'
            WHEN l.name_key IS NOT NULL THEN 'new' END AS resolved_from
FROM l LEFT JOIN k USING (name_key)
