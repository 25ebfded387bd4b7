SELECT * EXCLUDE (timestamps, with_reviews) FROM load_silver
