SELECT year(release_date)::INT AS release_year, count(*) AS games,
    count(*) FILTER (on_windows) / nullif(count(on_windows), 0) AS windows_share,
    count(*) FILTER (on_mac) / nullif(count(on_mac), 0) AS mac_share,
    count(*) FILTER (on_linux) / nullif(count(on_linux), 0) AS linux_share
FROM dim_game
GROUP BY release_year
