SELECT topic, msg_offset, content IS NULL AS decode_error,
    content ->> 'measInfoId' AS meas_info_id, content ->> 'jobId' AS job_id, content ->> 'granPeriod' AS gran_period,
    event_time AS begin_at,
    IF(regexp_full_match(content ->> 'endTime', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'),
        TRY_CAST(content ->> 'endTime' AS TIMESTAMPTZ) AT TIME ZONE 'UTC', NULL) AS end_at,
    content ->> 'measObjLdn' AS meas_obj_ldn, content ->> 'nodeid' AS node_id, content ->> 'localDn' AS local_dn,
    content ->> 'kpiId' AS kpi_id, content ->> 'kpiName' AS kpi_name,
    TRY_CAST((content -> 'kpiValue')::VARCHAR AS DOUBLE) AS kpi_value
FROM messages WHERE topic <> 'csv'
