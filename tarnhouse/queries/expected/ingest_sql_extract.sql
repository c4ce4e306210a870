SELECT * FROM research
