SELECT * FROM eligible_apps ANTI JOIN (SELECT * FROM popular_apps WHERE pos <= 240) USING (appid)
