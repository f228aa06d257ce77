WITH {{numbered_runs}},
snapshots AS (
    SELECT e.* FROM equipment e JOIN numbered_runs USING (run_date) WHERE from_newest <> 2
),
{{fresh}}, opening AS (SELECT * FROM fresh), {{merged}}
SELECT * FROM merged
