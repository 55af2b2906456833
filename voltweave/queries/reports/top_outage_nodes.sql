SELECT * FROM $longest_outages ORDER BY total_outage_hours DESC, node_id
