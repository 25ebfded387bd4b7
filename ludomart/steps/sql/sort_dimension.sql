SELECT row_number() OVER (ORDER BY genre_id) AS pos, * FROM dim_genre
