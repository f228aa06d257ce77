WITH {{loaded_dimension}}
SELECT * FROM loaded_dimension
