SELECT ingest_seq, percent, if(percent < 0, 0, if(percent > 100, 100, percent)) AS clipped
FROM typed_rates
