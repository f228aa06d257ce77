-- Every delivered line with its record.
WITH lines AS (SELECT * FROM failure_log), {{parsed}}
SELECT * FROM parsed
