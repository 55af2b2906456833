SELECT * FROM $surges ORDER BY pct_above_avg DESC, node_id
