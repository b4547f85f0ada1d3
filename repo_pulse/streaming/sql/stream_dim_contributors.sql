SELECT * FROM dim_contributors
