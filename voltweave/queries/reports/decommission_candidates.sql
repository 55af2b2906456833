SELECT * EXCLUDE (unrounded_pct), 'DECOMMISSION CANDIDATE' AS utilisation_status
FROM $utilisation
WHERE utilisation_pct < 20
ORDER BY utilisation_pct, node_id
