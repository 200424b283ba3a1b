-- needs: labelled_points
SELECT * FROM labelled_points
