-- One supplier per normalised name: master rows win, else the smallest trimmed lot text.
WITH m AS (SELECT lower(trim(name)) AS name_key, id, trim(name) AS name FROM suppliers
           WHERE name IS NOT NULL AND trim(name) <> ''),
mk AS (SELECT name_key, arg_min(name, id) AS name, min(id) AS supplier_id FROM m GROUP BY name_key),
lg AS (SELECT lower(trim(supplier)) AS name_key, min(trim(supplier)) AS name FROM stock_lots
       WHERE supplier IS NOT NULL AND trim(supplier) <> '' GROUP BY 1)
SELECT name_key, name, 'master' AS source, supplier_id FROM mk
UNION ALL
SELECT name_key, name, 'legacy' AS source, CAST(NULL AS VARCHAR) AS supplier_id FROM lg
WHERE name_key NOT IN (SELECT name_key FROM mk)
