SELECT * FROM zero_split
