-- needs: disturbances
SELECT r.t AS hash_key_occurrence, arg_min(r.u, (b.s, r.u)) AS first_ticket, count(*) AS n_tickets
FROM reach r JOIN started b ON b.t = r.u GROUP BY r.t
