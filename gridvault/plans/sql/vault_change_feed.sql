-- needs: vault_changes
SELECT * FROM vault_changes
