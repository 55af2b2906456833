WITH spans AS (
    SELECT
        region,
        affected_mw,
        alert_timestamp::DATE AS opened,
        CASE WHEN is_resolved THEN greatest(opened, resolution_timestamp::DATE) END AS closed
    FROM alert_history
    LEFT JOIN grid_nodes USING (node_id)
    WHERE alert_timestamp IS NOT NULL
),
on_each_date AS (
    SELECT
        *,
        unnest((SELECT list_distinct(list(opened) || list(closed)) FROM spans)) AS backlog_date
    FROM spans
)
SELECT
    region,
    backlog_date,
    count(*) FILTER (opened = backlog_date) AS opened_count,
    count(*) FILTER (closed = backlog_date) AS closed_count,
    count(*) FILTER (is_open) AS open_count,
    coalesce(sum(affected_mw) FILTER (is_open), 0)::DOUBLE AS open_affected_mw
FROM (
    SELECT *, opened <= backlog_date AND (closed <= backlog_date) IS NOT true AS is_open
    FROM on_each_date
)
GROUP BY ALL
