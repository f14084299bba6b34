-- Journal entries of docker, containerd and kubelet with renamed and pruned keys.
WITH l AS (
    SELECT DISTINCT ON (source_id, seq) source_id, seq, line FROM raw_lines
    WHERE tag = 'dataplane.systemd.journal' AND json_valid(line) AND json_type(line) = 'OBJECT'
),
m AS (SELECT source_id, seq, CAST(json(line) AS MAP(VARCHAR, VARCHAR)) AS m FROM l),
k AS (
    SELECT source_id, seq, m,
           list_filter(list_transform(map_entries(m), lambda e: {'key': CASE e.key WHEN '_HOSTNAME' THEN 'hostname'
                                                                         WHEN '_SYSTEMD_UNIT' THEN 'systemd_unit'
                                                                         WHEN 'MESSAGE' THEN 'message' ELSE e.key END,
                                                                  'value': e.value}),
                       lambda e: contains(e.key, 'hostname') OR contains(e.key, 'systemd_unit') OR contains(e.key, 'message')) AS kept
    FROM m WHERE m['_SYSTEMD_UNIT'] IN ('docker.service', 'containerd.service', 'kubelet.service')
),
f AS (SELECT source_id, seq, m, map_from_entries(kept) AS fields FROM k)
SELECT source_id, seq, make_timestamp(TRY_CAST(m['__REALTIME_TIMESTAMP'] AS BIGINT)) AS ts,
       fields['hostname'] AS hostname, fields['systemd_unit'] AS systemd_unit, fields['message'] AS message, fields
FROM f
