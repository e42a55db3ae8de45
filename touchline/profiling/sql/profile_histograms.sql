WITH amounts(table_name, column_name, cents) AS (
    SELECT 'raw_appearances', 'minutes_played', minutes_played::HUGEINT * 100 FROM raw_appearances
    UNION ALL SELECT 'raw_appearances', 'date', (date - DATE '1970-01-01') * 100
              FROM raw_appearances
    UNION ALL SELECT 'raw_transfers', 'transfer_fee', (transfer_fee::DECIMAL(30, 2) * 100)::HUGEINT
              FROM raw_transfers
    UNION ALL SELECT 'raw_player_valuations', 'market_value_in_eur',
                     (market_value_in_eur::DECIMAL(30, 2) * 100)::HUGEINT FROM raw_player_valuations
), ranges AS (
    SELECT table_name, column_name, min(cents) AS low, max(cents) - min(cents) AS span
    FROM amounts WHERE cents IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT table_name, column_name, least(50 * (cents - low) // greatest(span, 1), 49) AS bin_no,
           count(*) AS n
    FROM amounts JOIN ranges USING (table_name, column_name)
    WHERE cents IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, bin_no, (low + bin_no * span / 50) / 100 AS lower_edge,
       (low + (bin_no + 1) * span / 50) / 100 AS upper_edge, ifnull(n, 0) AS value_count
FROM (SELECT *, unnest(range(if(span = 0, 1, 50))) AS bin_no FROM ranges)
LEFT JOIN filled USING (table_name, column_name, bin_no)
