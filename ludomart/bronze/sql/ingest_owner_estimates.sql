SELECT * EXCLUDE (response_seq) FROM added_estimates
