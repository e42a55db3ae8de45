WITH moves AS {{transfer_history}}
SELECT player_id, buy.to_club_id AS club_id, buy.transfer_date AS bought_on,
       sale.transfer_date AS sold_on, buy.transfer_fee AS bought_for, sale.transfer_fee AS sold_for,
       sold_on - bought_on AS days_held, (sold_for - bought_for)::DECIMAL(19, 2) AS profit
FROM moves buy JOIN moves sale USING (player_id)
WHERE sale.move_no = buy.move_no + 1 AND sale.from_club_id = buy.to_club_id
