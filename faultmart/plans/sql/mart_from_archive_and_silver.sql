WITH {{lifetime_mart}}
SELECT * FROM lifetime_mart
