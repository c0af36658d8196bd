SELECT * EXCLUDE (feed) RENAME (winner_code AS race_winner_code) FROM classified_pairs WHERE feed = 'results'
