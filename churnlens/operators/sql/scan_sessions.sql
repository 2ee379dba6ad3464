SELECT * FROM loaded
