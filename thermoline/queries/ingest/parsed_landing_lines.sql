-- Each landed line with its fields and status. Kinds: text, integer, number, boolean, date, moment.
WITH layouts (source_table, header, kinds) AS (
    VALUES
        ('shipments', 'shipment_id,product_id,route_id,carrier_id,ship_date', 'ttttd'),
        ('shipment_legs', 'leg_id,shipment_id,leg_sequence,device_id,planned_distance_km,leg_start_ts,leg_end_ts,'
            || 'is_final_leg,has_cold_chain_break', 'ttitnmmbb'),
        ('sensor_readings', 'reading_id,leg_id,device_id,reading_ts,ingested_at,temperature_value,temperature_unit',
            'tttmmnt'),
        ('shipment_events', 'event_id,shipment_id,leg_id,event_type,event_ts,ingested_at', 'ttttmm')
),
tokenized AS (
    SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS tokens,
           [nullif(if(t LIKE '"%', replace(t[2:-2], '""', '"'), t), '') FOR t IN tokens] AS fields
    FROM landing_lines LEFT JOIN layouts USING (source_table)
),
misfits AS (
    SELECT line_id
    FROM (SELECT line_id, unnest(fields) AS field, unnest(string_split(kinds, '')) AS kind FROM tokenized)
    WHERE field IS NOT NULL AND NOT CASE kind
        WHEN 'i' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'n' THEN field SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
        WHEN 'b' THEN lower(field) IN ('true', 'false')
        WHEN 'd' THEN field SIMILAR TO '\d{4}-\d\d-\d\d' AND coalesce(year(try_cast(field AS DATE)), 0) > 0
        WHEN 'm' THEN field SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
            AND coalesce(year(try_cast(field AS TIMESTAMP)), 0) > 0
    END
)
SELECT line_id, source_table, file_name, line_no, fields,
       CASE
           WHEN header IS NULL THEN 'unknown_table'
           WHEN coalesce(line_text, '') = '' THEN 'blank'
           WHEN array_to_string(tokens, ',') <> line_text OR len(fields) <> length(kinds) THEN 'malformed'
           WHEN fields = string_split(header, ',') THEN 'header'
           WHEN fields[1] IS NULL THEN 'missing_id'
           WHEN line_id IN (FROM misfits) THEN 'bad_value'
           ELSE 'accepted'
       END AS status
FROM tokenized
