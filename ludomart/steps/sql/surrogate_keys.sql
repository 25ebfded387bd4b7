SELECT row_number() OVER (ORDER BY name) AS publisher_id, name AS publisher_name
FROM explode_names
GROUP BY name
