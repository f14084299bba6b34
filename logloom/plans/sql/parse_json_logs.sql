-- Web app records with the top-level fields of JSON-object bodies merged into attributes.
WITH r AS (
    SELECT record_id, attributes, body,
           CASE WHEN starts_with(body, '{') AND coalesce(json_valid(body), false)
                THEN json_type(CASE WHEN starts_with(body, '{') AND json_valid(body) THEN body ELSE '{}' END) = 'OBJECT'
                ELSE false END AS is_object
    FROM log_records WHERE resource['k8s.deployment.name'] IN ('web-api', 'web-admin')
),
f AS (
    SELECT r.record_id, j.key, j.id,
           CASE WHEN j.type = 'NULL' THEN NULL WHEN j.type = 'VARCHAR' THEN j.value->>'$' ELSE j.value::VARCHAR END AS v, j.type
    FROM r, json_each(CASE WHEN r.is_object THEN r.body ELSE '{}' END) j WHERE r.is_object
),
last AS (SELECT record_id, key, v FROM f QUALIFY row_number() OVER (PARTITION BY record_id, key ORDER BY id DESC) = 1),
fresh AS (
    SELECT record_id, list({'key': key, 'value': v}) FILTER (WHERE v IS NOT NULL) AS entries FROM last GROUP BY record_id
),
m AS (
    SELECT r.record_id, r.attributes, r.is_object, coalesce(fresh.entries, []) AS entries
    FROM r LEFT JOIN fresh USING (record_id)
)
SELECT record_id,
       CASE WHEN is_object THEN map_from_entries(list_concat(
                list_filter(map_entries(coalesce(attributes, MAP {}::MAP(VARCHAR, VARCHAR))),
                            lambda e: NOT list_contains(list_transform(entries, lambda x: x.key), e.key)),
                entries))
            ELSE attributes END AS attributes
FROM m
