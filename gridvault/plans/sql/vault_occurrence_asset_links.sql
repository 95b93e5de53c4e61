-- needs: event_links
SELECT * FROM occ_links
