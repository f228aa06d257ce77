WITH {{incidents}}
SELECT * FROM incidents
