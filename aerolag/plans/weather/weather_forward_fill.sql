-- uses: stored_readings; filled_readings = filled(stored_readings)
SELECT * FROM filled_readings
