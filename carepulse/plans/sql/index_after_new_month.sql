SELECT * FROM scored_index
