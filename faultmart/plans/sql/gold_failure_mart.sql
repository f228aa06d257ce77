WITH {{stored_mart}}
SELECT * FROM stored_mart
