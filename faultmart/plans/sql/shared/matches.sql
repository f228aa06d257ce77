-- The rows of `records`, once per match with `pairs` and the current rows of `dimension`.
SELECT r.*, d.equipment_id, d.name AS equipment_name, d.group_name, NULL AS label
FROM records r
LEFT JOIN pairs p ON p.sensor_id = r.sensor_id
LEFT JOIN (SELECT * FROM dimension WHERE "current") d ON d.equipment_id = p.equipment_id
