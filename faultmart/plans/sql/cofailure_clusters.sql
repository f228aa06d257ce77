WITH RECURSIVE {{cofailures}},
links AS (
    SELECT sensor_a AS sensor_id, sensor_b AS other FROM cofailures
    UNION ALL
    SELECT sensor_b, sensor_a FROM cofailures
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT r.sensor_id, l.other FROM reach r JOIN links l ON l.sensor_id = r.other
)
SELECT sensor_id, min(other) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM links l WHERE l.sensor_id = r.sensor_id) AS links
FROM reach r
GROUP BY sensor_id
