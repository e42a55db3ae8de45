WITH moves AS {{current_transfers}},
     buys AS (SELECT to_club_id AS club_id, count(*) AS n, sum(transfer_fee) AS fees
              FROM moves GROUP BY ALL),
     sales AS (SELECT from_club_id AS club_id, count(*) AS n, sum(transfer_fee) AS fees
               FROM moves GROUP BY ALL)
SELECT club_id, ifnull(buys.n, 0) AS arrivals, ifnull(sales.n, 0) AS departures,
       ifnull(buys.fees, 0) AS spent, ifnull(sales.fees, 0) AS received,
       received - spent AS balance,
       (CASE WHEN record = '+-0' THEN 0
             WHEN regexp_full_match(record, '\+?€-?[0-9]{1,6}(\.[0-9]{1,2})?(k|m|bn)?')
             THEN regexp_extract(record, '[-0-9.]+')::DECIMAL(20, 2) * CASE record[-1]
                  WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 WHEN 'n' THEN 1000000000 ELSE 1 END
        END)::DECIMAL(18, 2) AS stated_balance
FROM (SELECT club_id, net_transfer_record AS record FROM raw_clubs)
LEFT JOIN buys USING (club_id)
LEFT JOIN sales USING (club_id)
