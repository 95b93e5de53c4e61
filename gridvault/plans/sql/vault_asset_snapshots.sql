-- needs: snapshots
SELECT * FROM snapshots
