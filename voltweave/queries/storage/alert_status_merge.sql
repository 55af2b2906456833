WITH delivered AS (
    SELECT * EXCLUDE (file_name, line_no)
    FROM $loaded_alerts
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT
    d.*,
    CASE
        WHEN stored.alert_id IS NULL THEN 'inserted'
        WHEN d.is_resolved AND stored.is_resolved IS NOT true THEN 'resolved'
        WHEN d IS DISTINCT FROM stored THEN 'updated'
        ELSE 'kept'
    END AS change_type
FROM delivered AS d
LEFT JOIN alert_history AS stored ON d.alert_id = stored.alert_id
UNION ALL
SELECT *, 'kept' FROM alert_history ANTI JOIN delivered USING (alert_id)
