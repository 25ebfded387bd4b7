SELECT * FROM listed_apps
