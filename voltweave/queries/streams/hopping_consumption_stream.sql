SELECT * FROM $rolling_windows
