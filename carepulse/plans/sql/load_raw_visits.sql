SELECT * FROM current_visits
