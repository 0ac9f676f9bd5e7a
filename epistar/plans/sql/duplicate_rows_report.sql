-- Rows, distinct rows and surplus repeats per raw table.
SELECT 'boletim' AS table_name, (SELECT count(*) FROM boletim) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM boletim)) AS distinct_rows,
       (SELECT count(*) FROM boletim) - (SELECT count(*) FROM (SELECT DISTINCT * FROM boletim)) AS repeated
UNION ALL
SELECT 'caso', (SELECT count(*) FROM caso), (SELECT count(*) FROM (SELECT DISTINCT * FROM caso)),
       (SELECT count(*) FROM caso) - (SELECT count(*) FROM (SELECT DISTINCT * FROM caso))
UNION ALL
SELECT 'caso_full', (SELECT count(*) FROM caso_full), (SELECT count(*) FROM (SELECT DISTINCT * FROM caso_full)),
       (SELECT count(*) FROM caso_full) - (SELECT count(*) FROM (SELECT DISTINCT * FROM caso_full))
UNION ALL
SELECT 'obito_cartorio', (SELECT count(*) FROM obito_cartorio),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM obito_cartorio)),
       (SELECT count(*) FROM obito_cartorio) - (SELECT count(*) FROM (SELECT DISTINCT * FROM obito_cartorio))
