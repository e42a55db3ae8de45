SELECT calendar.*, count(transfer_date) AS transfer_rows
FROM {{dim_transfer_date}} calendar
LEFT JOIN raw_transfers ON transfer_date = date_day
GROUP BY ALL
