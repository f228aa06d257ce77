-- The mart of `records` under `dimension` and the newest sensor list.
WITH {{pairs}}, {{matches}}, {{labelled_mart}}
SELECT * EXCLUDE (label) FROM labelled_mart
