-- The dimension after all deliveries.
WITH snapshots AS (SELECT * FROM equipment), {{fresh}}, opening AS (SELECT * FROM fresh), {{merged}}
SELECT * FROM merged
