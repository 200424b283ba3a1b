-- needs: archive_labels
SELECT DISTINCT label FROM archive_labels
