-- needs: state_links
SELECT * FROM state_links
