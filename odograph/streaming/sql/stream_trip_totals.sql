-- needs: trip_totals
SELECT * FROM trip_totals
