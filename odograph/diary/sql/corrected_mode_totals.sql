-- needs: clean_points, clean_labels, gps_spikes, trip_totals
WITH steps AS (
    SELECT p.*, label, label_id, start_time,
        date_diff('second', recorded_at, lead(recorded_at) OVER trip) / 3600 AS hours,
        latitude <> lead(latitude) OVER trip OR longitude <> lead(longitude) OVER trip AS moves,
        sin(radians(latitude)) * sin(radians(lead(latitude) OVER trip))
            + cos(radians(latitude)) * cos(radians(lead(latitude) OVER trip))
            * cos(radians(longitude) - radians(lead(longitude) OVER trip)) AS cosine
    FROM (FROM clean_points ANTI JOIN gps_spikes USING (user_id, trajectory_id, recorded_at, latitude, longitude)) p
    JOIN clean_labels l ON p.user_id = l.user_id AND recorded_at BETWEEN start_time AND end_time
    WINDOW trip AS (PARTITION BY label_id ORDER BY recorded_at, trajectory_id, latitude, longitude)
), once AS (
    FROM steps
    WHERE moves AND cosine BETWEEN -1 AND 1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, trajectory_id, recorded_at, latitude, longitude ORDER BY start_time DESC, label_id DESC
    )
), corrected AS (
    SELECT user_id, label, sum(6371 * acos(cosine)) AS km, sum(hours) AS hours FROM once GROUP BY ALL
), reported AS (
    SELECT user_id, label, sum(total_distance_km) AS km, sum(total_duration_h) AS hours FROM trip_totals GROUP BY ALL
)
SELECT user_id, label, coalesce(r.km, 0) AS reported_km, coalesce(c.km, 0) AS corrected_km,
    coalesce(r.hours, 0) AS reported_h, coalesce(c.hours, 0) AS corrected_h
FROM reported r
FULL JOIN corrected c USING (user_id, label)
