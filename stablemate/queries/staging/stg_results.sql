SELECT * EXCLUDE (feed) FROM classified_entries WHERE feed = 'results'
