SELECT * FROM $planning_nodes
