-- The rows of `lines` with the record that each holds.
WITH split AS (
    SELECT *, string_split(value, chr(9)) AS fields FROM lines
),
texts AS (
    SELECT *,
        replace(regexp_replace(fields[1], '[\[\]]', '', 'g'), '/', '-') AS time_text,
        trim(regexp_replace(fields[5], 'vibration|,', '', 'g'), ' ') AS temperature_text,
        trim(replace(fields[6], ')', ''), ' ') AS vibration_text,
        '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number
    FROM split
)
SELECT * EXCLUDE (time_text, number),
    CASE
        WHEN regexp_full_match(time_text, '\d{4}-\d\d?-\d\d?( ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?')
            AND time_text NOT LIKE '0000%'
        THEN try_strptime(time_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
    END AS created_at_dt,
    fields[2] AS log_level,
    regexp_replace(fields[3], '[^0-9]', '', 'g') AS sensor_id,
    CASE
        WHEN temperature_text = 'err' THEN 0
        WHEN regexp_full_match(temperature_text, number)
            THEN try_cast(temperature_text AS DECIMAL(18, 2))
    END AS temperature,
    CASE
        WHEN vibration_text = 'err' THEN 0
        WHEN regexp_full_match(vibration_text, number)
            THEN try_cast(vibration_text AS DECIMAL(18, 2))
    END AS vibration
FROM texts
