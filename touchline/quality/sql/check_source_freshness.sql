SELECT table_name, max_loaded_at,
       floor((epoch_us(TIMESTAMP '2026-07-29 12:00:00') - epoch_us(max_loaded_at)) / 1e6)::BIGINT
           AS age_seconds,
       if(max_loaded_at >= TIMESTAMP '2026-07-01 12:00:00', 'pass', 'warn') AS status
FROM {{raw_loads}}
WHERE table_name NOT IN ('raw_clubs', 'raw_competitions')
