-- The groups of each equipment's current versions.
SELECT DISTINCT equipment_id, group_name FROM dim_equipment WHERE "current"
