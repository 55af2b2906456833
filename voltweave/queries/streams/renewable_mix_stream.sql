SELECT * FROM $renewable_windows
