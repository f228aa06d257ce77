WITH {{stored_mart}}
SELECT log_level, sum(count)::BIGINT AS failures FROM stored_mart GROUP BY log_level
