SELECT * FROM judged_pings WHERE reason IS NULL
