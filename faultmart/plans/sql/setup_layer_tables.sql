WITH layout(layer, table_name, table_rows, definitions) AS (
    VALUES
    ('bronze', 'equipment', 0, [
        'equipment_id string', 'name string', 'group_name string', 'updated_at_dt timestamp_ntz',
        'etl_inserted timestamp_ntz', 'partition string']),
    ('bronze', 'equipment_sensors', 0, [
        'equipment_id string', 'sensor_id string', 'etl_inserted timestamp_ntz',
        'partition string']),
    ('bronze', 'equipment_failure_sensors', 0, [
        'value string', 'etl_inserted timestamp_ntz', 'partition string']),
    ('silver', 'dim_equipment', (SELECT count(*) FROM dim_equipment), [
        'equipment_sk string', 'equipment_id string', 'name string', 'group_name string',
        'updated_at_dt timestamp_ntz', 'current boolean', 'valid_from timestamp_ntz',
        'valid_to timestamp_ntz']),
    ('silver', 'equipment_failure_sensors', (SELECT count(*) FROM failure_history), [
        'created_at_dt timestamp_ntz', 'log_level string', 'sensor_id string',
        'temperature decimal(18,2)', 'vibration decimal(18,2)', 'etl_inserted timestamp_ntz',
        'partition string']),
    ('gold', 'equipment_failure_mart', 0, [
        'equipment_id string', 'sensor_id string', 'log_level string', 'created_at_dt date',
        'equipment_name string', 'group_name string', 'count int', 'avg_temperature decimal(18,2)',
        'avg_vibration decimal(18,2)', 'etl_inserted timestamp_ntz', 'partition string'])
),
listed AS (SELECT *, unnest(definitions) AS definition FROM layout)
SELECT layer, table_name,
    split_part(definition, ' ', 1) AS column_name,
    split_part(definition, ' ', 2) AS data_type,
    column_name = 'partition' AS is_partition,
    table_rows::BIGINT AS table_rows
FROM listed
