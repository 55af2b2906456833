SELECT * FROM $peak_windows
