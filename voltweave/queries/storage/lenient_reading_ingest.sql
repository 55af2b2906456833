SELECT * FROM $planning_readings
