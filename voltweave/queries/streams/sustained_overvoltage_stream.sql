SELECT * FROM $overvoltage_windows
