-- Admin access lines to eleven fields; NULLs unless the whole line matches.
WITH r AS (
    SELECT record_id, body,
           regexp_matches(body, '^(\d{1,3}(?:\.\d{1,3}){3})\s+(-)\s+(-)\s+\[(\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]\s+"([A-Z]+)\s+(\S+)\s+HTTP/(\d\.\d)"\s+(\d{3})\s+(\d+)\s+"([^"]*)"\s+"([^"]*)"\s*\z') AS ok
    FROM log_records WHERE resource['k8s.deployment.name'] = 'web-admin'
),
x AS (
    SELECT record_id, ok,
           regexp_extract(body, '^(\d{1,3}(?:\.\d{1,3}){3})\s+(-)\s+(-)\s+\[(\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]\s+"([A-Z]+)\s+(\S+)\s+HTTP/(\d\.\d)"\s+(\d{3})\s+(\d+)\s+"([^"]*)"\s+"([^"]*)"\s*\z',
                          ['client_ip', 'ident', 'auth_user', 'timestamp', 'method', 'request_uri', 'http_version',
                           'status', 'bytes', 'referer', 'user_agent']) AS f
    FROM r
)
SELECT record_id,
       CASE WHEN ok THEN f.client_ip END AS client_ip, CASE WHEN ok THEN f.ident END AS ident,
       CASE WHEN ok THEN f.auth_user END AS auth_user, CASE WHEN ok THEN f.timestamp END AS timestamp,
       CASE WHEN ok THEN f.method END AS method, CASE WHEN ok THEN f.request_uri END AS request_uri,
       CASE WHEN ok THEN f.http_version END AS http_version, CASE WHEN ok THEN f.status END AS status,
       CASE WHEN ok THEN f.bytes END AS bytes, CASE WHEN ok THEN f.referer END AS referer,
       CASE WHEN ok THEN f.user_agent END AS user_agent
FROM x
