SELECT ingest_seq, total_positive, total_reviews, positive_ratio, has_reviews FROM typed_summaries
