SELECT
    * EXCLUDE (unrounded_pct),
    CASE
        WHEN unrounded_pct < 20 THEN 'DECOMMISSION CANDIDATE'
        WHEN unrounded_pct < 50 THEN 'LOW UTILISATION'
        WHEN unrounded_pct < 80 THEN 'NORMAL'
        ELSE 'HIGH UTILISATION'
    END AS utilisation_status
FROM $utilisation
ORDER BY utilisation_pct, node_id
