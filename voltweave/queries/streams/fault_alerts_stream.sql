SELECT * FROM $fault_alerts
