SELECT * FROM clean_fact
