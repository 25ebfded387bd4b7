SELECT response_seq, requested_appid AS source_appid, source_name,
    replace(extracted_at::VARCHAR, ' ', 'T') || '+00:00' AS extracted_timestamp
FROM decode_reviews
