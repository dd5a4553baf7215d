-- Views that the SQL definitions of the jobs share, in DuckDB's dialect. Times are UTC without a zone.
WITH text_counters AS (
    SELECT 'radio' AS family, node_id AS sender, * FROM radio_counters
    UNION ALL BY NAME
    SELECT 'hardware' AS family, local_dn AS sender, 'hardware' AS feed, * FROM hardware_counters
),
-- Both counter tables. `number` is null for NIL, where `value` and `whole_value` are 0.
counters AS (
    SELECT
        * EXCLUDE (iso, decimal_form) REPLACE (arrived_at AT TIME ZONE 'UTC' AS arrived_at),
        IF(regexp_full_match(begin_time, iso), TRY_CAST(begin_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC', NULL)
            AS begin_at,
        IF(regexp_full_match(end_time, iso), TRY_CAST(end_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC', NULL) AS end_at,
        CASE WHEN regexp_full_match(kpi_value, decimal_form || '([eE][+-]?\d+)?\s*')
            AND isfinite(TRY_CAST(kpi_value AS DOUBLE)) THEN TRY_CAST(kpi_value AS DOUBLE) END AS number,
        IF(kpi_value = 'NIL', 0, number) AS value,
        IF(kpi_value = 'NIL' OR regexp_full_match(kpi_value, decimal_form || '\s*'),
            TRY_CAST(trunc(value) AS INTEGER), NULL) AS whole_value
    FROM (
        SELECT *, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)' AS iso,
            '\s*[+-]?(\d+\.?\d*|\.\d+)' AS decimal_form
        FROM text_counters
    )
),
-- All export rows, with the hour they report on and their names as the feed fills them.
cells AS (
    SELECT *, coalesce(enodeb_name, 'N/A') AS station,
        IF(regexp_full_match(report_time, '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):\d\d'),
            date_trunc('hour', try_strptime(report_time, '%m-%d-%Y %H:%M')), NULL) AS hour_start
    FROM cell_kpis
),
-- The row loaded last for each cell and hour.
readings AS (
    SELECT *, hour_start::DATE AS report_day FROM cells
    WHERE cell_name IS NOT NULL AND hour_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cell_name, hour_start ORDER BY arrived_at DESC, row_id DESC) = 1
),
-- The messages of the four topics. `content` is null unless the value is one complete JSON object.
messages AS (
    SELECT
        * REPLACE (sent_at AT TIME ZONE 'UTC' AS sent_at),
        CASE topic WHEN 'xmlt_fast' THEN 'filesxmlonly' WHEN 'xmlt' THEN 'filesgziphere'
            WHEN 'csv' THEN 'filescsv' WHEN 'xmlhard' THEN 'xmlhardware' END AS index_name,
        IF(json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{'), msg_value, NULL)::JSON AS content,
        IF(topic = 'csv', content ->> 'Time', content ->> 'beginTime') AS time_text,
        IF(regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'),
            TRY_CAST(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC', NULL) AS event_time
    FROM topic_messages
    WHERE topic IN ('xmlt_fast', 'xmlt', 'csv', 'xmlhard')
)
