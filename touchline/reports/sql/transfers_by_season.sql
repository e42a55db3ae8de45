SELECT ifnull(calendar.transfer_season, 'Unknown') AS season_label, count(*) AS transfers,
       count(DISTINCT player_id) AS players, count(*) FILTER (transfer_fee > 0) AS paid_transfers,
       count(*) FILTER (transfer_fee = 0) AS free_transfers,
       count(*) - count(transfer_fee) AS unknown_fees, sum(transfer_fee) AS total_fees,
       max(transfer_fee) AS highest_fee
FROM {{current_transfers}}
LEFT JOIN {{dim_transfer_date}} calendar ON transfer_date = date_day
GROUP BY ALL
