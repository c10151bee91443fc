-- with: export_fields
SELECT '(' || kept_text || ')' AS stored_line FROM export_fields WHERE loadable
