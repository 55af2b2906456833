WITH RECURSIVE passes AS (
    SELECT node_id, list(consumption_mwh) AS kept, count(*) AS initial_count, 0 AS rounds
    FROM $archived_readings
    WHERE node_id IS NOT NULL AND consumption_mwh IS NOT NULL
    GROUP BY node_id
    UNION ALL
    SELECT node_id, inliers, initial_count, rounds + 1
    FROM (
        SELECT *, [x FOR x IN kept IF abs(x - centre) <= 3 * spread] AS inliers
        FROM (SELECT *, list_avg(kept) AS centre, list_stddev_samp(kept) AS spread FROM passes)
        WHERE list_min(kept) < list_max(kept)
    )
    WHERE len(inliers) < len(kept)
)
SELECT
    node_id,
    len(kept) AS kept_count,
    initial_count - len(kept) AS removed_count,
    rounds,
    list_avg(kept) AS baseline_mean,
    list_stddev_samp(kept) AS baseline_std
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY node_id)
