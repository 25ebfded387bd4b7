SELECT * FROM listed_apps SEMI JOIN eligible_apps USING (appid)
