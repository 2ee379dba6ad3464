SELECT * FROM loaded_all
