WITH {{validated_log}}
SELECT run_date, value, reason FROM validated_log WHERE reason IS NOT NULL
