-- Every delivered line with its record and the reason, if any, to reject it.
WITH {{parsed_log}}
SELECT *,
    CASE
        WHEN regexp_full_match(value, '[ \t]*') THEN 'blank'
        WHEN len(fields) < 6 THEN 'too_few_fields'
        WHEN len(fields) > 6 THEN 'too_many_fields'
        WHEN created_at_dt IS NULL THEN 'bad_time'
        WHEN sensor_id = '' THEN 'bad_sensor'
        WHEN temperature IS NULL THEN 'bad_temperature'
        WHEN vibration IS NULL THEN 'bad_vibration'
    END AS reason
FROM parsed_log
