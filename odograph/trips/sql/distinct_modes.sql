-- needs: clean_labels
SELECT DISTINCT label FROM clean_labels
