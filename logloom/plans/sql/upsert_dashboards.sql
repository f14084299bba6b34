-- Final dashboard state after replaying accepted imports in order.
WITH a AS (
    SELECT * FROM config_history
    WHERE kind = 'dashboard' AND config_key IS NOT NULL AND config_key <> '' AND config IS NOT NULL
      AND json_valid(config) AND json_type(config) = 'OBJECT'
)
SELECT config_key, arg_max(config, (import_id, imported_at, config)) AS config, min(import_id) AS first_import,
       arg_max(import_id, (import_id, imported_at, config)) AS last_import, count(*) AS writes
FROM a GROUP BY config_key
