-- Current pipeline definition per key, decoded, falling back to the previous decodable version.
WITH r AS (
    SELECT config_key, version, imported_at, import_id, config,
           coalesce(json_valid(config) AND json_type(config) = 'OBJECT', false) AS ok
    FROM config_history WHERE kind = 'pipeline' AND config_key IS NOT NULL
),
t AS (SELECT config_key, arg_max(version, (version, imported_at, import_id)) AS version FROM r GROUP BY config_key),
g AS (
    SELECT config_key, arg_max(version, (version, imported_at, import_id)) AS used_version,
           arg_max(config, (version, imported_at, import_id)) AS config
    FROM r WHERE ok GROUP BY config_key
)
SELECT t.config_key, t.version, g.used_version, g.config_key IS NOT NULL AS decoded,
       TRY_CAST(g.config->>'$.enabled' AS BOOLEAN) AS enabled, TRY_CAST(g.config->>'$.orderId' AS INTEGER) AS order_id
FROM t LEFT JOIN g USING (config_key)
