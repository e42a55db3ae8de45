WITH shares AS (
    SELECT *, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY at_load, column_name) AS share
    FROM (SELECT loaded_timestamp AS at_load,
                 unnest(['competition_id', 'goals', 'minutes_played']) AS column_name,
                 unnest([competition_id, goals::TEXT, minutes_played::TEXT]) AS value
          FROM raw_appearances)
    GROUP BY at_load, column_name, value
), loads AS (
    SELECT *, lag(loaded_timestamp) OVER (ORDER BY loaded_timestamp) AS previous_timestamp
    FROM (SELECT DISTINCT loaded_timestamp FROM raw_appearances)
    QUALIFY previous_timestamp IS NOT NULL
), changes AS (
    SELECT loaded_timestamp, column_name, previous_timestamp, value,
           sum(if(at_load = loaded_timestamp, n, 0)) AS n,
           sum(if(at_load = loaded_timestamp, share, -share)) AS change
    FROM loads JOIN shares ON at_load BETWEEN previous_timestamp AND loaded_timestamp
    GROUP BY ALL
)
SELECT loaded_timestamp, column_name, previous_timestamp, sum(n)::BIGINT AS row_count,
       sum(if(value IS NULL, n, 0)) / sum(n) AS null_share, sum(abs(change)) / 2 AS distance
FROM changes
GROUP BY ALL
