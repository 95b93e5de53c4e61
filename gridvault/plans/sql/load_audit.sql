-- needs: vault_changes
SELECT target, action, count(*) AS rows_affected FROM vault_changes GROUP BY ALL
UNION ALL SELECT target, 'rejected', count(*) FROM fold_steps WHERE action = 'reject' GROUP BY ALL
