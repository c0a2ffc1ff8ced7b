SELECT * FROM districts
