-- needs: line_links
SELECT * FROM line_links
