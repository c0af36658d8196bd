SELECT * EXCLUDE (feed) RENAME (winner_code AS sprint_winner_code) FROM classified_pairs WHERE feed = 'sprint_results'
