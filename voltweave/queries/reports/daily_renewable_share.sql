SELECT * FROM $renewable_share ORDER BY reading_date, region
