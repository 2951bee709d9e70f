-- uses: labelled_flight_split; clean_flights = cleaned(flights)
SELECT * FROM clean_flights WHERE flight_id IN (SELECT flight_id FROM labelled_flight_split WHERE split_name = 'train')
