SELECT * FROM kept_tips
