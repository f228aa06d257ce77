-- Every delivered line cut before each record start; `whole` is the uncut line.
WITH marked AS (
    -- A line's own hash is a separator that it doesn't hold.
    SELECT run_date, value AS whole,
        string_split(
            value[:1] || regexp_replace(value[2:], '(\[\d{4}[-/]\d)', md5(value) || '\1', 'g'),
            md5(value)
        ) AS parts
    FROM failure_log
)
SELECT run_date, whole,
    generate_subscripts(parts, 1)::INTEGER AS record_no,
    len(parts)::INTEGER AS records_in_line,
    unnest(parts) AS value
FROM marked
