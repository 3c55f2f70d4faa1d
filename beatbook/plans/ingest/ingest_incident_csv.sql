SELECT * EXCLUDE (hour) FROM export_records
