-- Country and city of IPv4 access-log clients (admin and API formats) by range lookup.
WITH p AS (
    SELECT record_id, regexp_extract(body, '^(\S+)\s', 1) AS client_ip
    FROM log_records
    WHERE (resource['k8s.deployment.name'] = 'web-admin'
           AND regexp_matches(body, '^(\d{1,3}(?:\.\d{1,3}){3})\s+(-)\s+(-)\s+\[(\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]\s+"([A-Z]+)\s+(\S+)\s+HTTP/(\d\.\d)"\s+(\d{3})\s+(\d+)\s+"([^"]*)"\s+"([^"]*)"\s*\z'))
       OR (resource['k8s.deployment.name'] = 'web-api'
           AND regexp_matches(body, '^(\d{1,3}(?:\.\d{1,3}){3})\s+(-)\s+(-)\s+\[\[(\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]\]\s+"([A-Z]+)\s+(\S+)\s+HTTP/(\d\.\d)"\s+(\d{3})\s+(\d+)\s+"([^"]*)"\s+"([^"]*)"(\s+request_time_us=(\d+)\s+request_time_s=(\d+))?\s*\z'))
),
o AS (
    SELECT record_id, client_ip, string_split(client_ip, '.') AS parts FROM p
    WHERE regexp_full_match(client_ip, '\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}')
),
n AS (
    SELECT record_id, client_ip,
           parts[1]::BIGINT * 16777216 + parts[2]::BIGINT * 65536 + parts[3]::BIGINT * 256 + parts[4]::BIGINT AS ip_num
    FROM o WHERE parts[1]::INT <= 255 AND parts[2]::INT <= 255 AND parts[3]::INT <= 255 AND parts[4]::INT <= 255
)
SELECT n.record_id, n.client_ip, n.ip_num, r.country, r.city
FROM n LEFT JOIN ip_ranges r ON n.ip_num BETWEEN r.ip_from AND r.ip_to
QUALIFY row_number() OVER (PARTITION BY n.record_id ORDER BY r.ip_from DESC, r.ip_to ASC) = 1
