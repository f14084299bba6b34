-- Image pulls per 1980 s bucket.
SELECT make_timestamp((epoch_us(ts) // 1980000000) * 1980000000) AS bucket, count(*) AS count
FROM log_records WHERE ts IS NOT NULL AND attributes['k8s.event.reason'] = 'Pulled'
GROUP BY 1
