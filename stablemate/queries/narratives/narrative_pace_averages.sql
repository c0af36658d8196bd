SELECT * EXCLUDE (avg_stddev) FROM season_pace
