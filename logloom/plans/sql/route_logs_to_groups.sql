-- Destination log group and stream of every distinct raw line, for cluster prod-1.
SELECT DISTINCT ON (source_id, seq) source_id, seq,
       CASE WHEN starts_with(tag, 'application.') THEN '/aws/containerinsights/prod-1/application'
            WHEN starts_with(tag, 'dataplane.') THEN '/aws/containerinsights/prod-1/dataplane'
            WHEN starts_with(tag, 'host.') THEN '/aws/containerinsights/prod-1/host' END AS log_group,
       CASE WHEN starts_with(tag, 'application.') THEN regexp_replace(regexp_extract(source_id, '([^/]*)$', 1), '\.log$', '')
            ELSE split_part(source_id, ':', 1) || '.' || tag END AS log_stream,
       CAST(read_ts AS DATE) AS date
FROM raw_lines
