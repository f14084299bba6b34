-- Host syslog lines: time in 2026 (UTC), host, program, pid and message; others keep NULLs.
WITH l AS (SELECT DISTINCT ON (source_id, seq) source_id, seq, line FROM raw_lines WHERE tag = 'host.messages'),
x AS (
    SELECT source_id, seq,
           regexp_matches(line, '(?s)^([A-Z][a-z]{2}) +(\d{1,2}) +(\d{2}:\d{2}:\d{2}) (\S+) ([^\s\[\]:]+)(?:\[(\d+)\])?: (.*)\z') AS ok,
           regexp_extract(line, '(?s)^([A-Z][a-z]{2}) +(\d{1,2}) +(\d{2}:\d{2}:\d{2}) (\S+) ([^\s\[\]:]+)(?:\[(\d+)\])?: (.*)\z',
                          ['mon', 'day', 'hms', 'host', 'ident', 'pid', 'message']) AS f
    FROM l
)
SELECT source_id, seq,
       CASE WHEN ok THEN try_strptime('2026 ' || f.mon || ' ' || f.day || ' ' || f.hms || ' +0000', '%Y %b %d %H:%M:%S %z') END AS ts,
       CASE WHEN ok THEN f.host END AS host, CASE WHEN ok THEN f.ident END AS ident,
       CASE WHEN ok AND f.pid <> '' THEN TRY_CAST(f.pid AS BIGINT) END AS pid, CASE WHEN ok THEN f.message END AS message
FROM x
