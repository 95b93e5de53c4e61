-- needs: event_links
SELECT * FROM wo_links
