-- needs: trip_ends, unit_vectors
WITH ends AS (
    SELECT label_id, label, unnest(['origin', 'destination']) AS trip_end,
        unnest([origin, destination], recursive := true)
    FROM trip_ends
), closest AS (
    SELECT label_id, trip_end, label, stop_id, 12742 * asin(list_distance(e.v, s.v) / 2) AS distance_km
    FROM (ends JOIN unit_vectors USING (latitude, longitude)) e
    LEFT JOIN (transit_stops JOIN unit_vectors USING (latitude, longitude)) s ON true
    QUALIFY (distance_km > min(distance_km) OVER (PARTITION BY label_id, trip_end) + 1e-9) IS NOT TRUE
)
SELECT DISTINCT ON (label_id, trip_end) * FROM closest ORDER BY stop_id
