-- needs: facts
SELECT * FROM fact_asset_status
