-- needs: clean_labels
SELECT * FROM clean_labels WHERE start_time <= end_time
