SELECT * FROM popular_apps WHERE pos <= 60
