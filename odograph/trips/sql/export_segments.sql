-- needs: trip_segments
SELECT * FROM trip_segments
