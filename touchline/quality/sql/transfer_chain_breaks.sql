WITH moves AS {{transfer_history}}
SELECT player_id, arrival.transfer_date AS joined_on, arrival.to_club_id AS joined_club_id,
       departure.transfer_date AS left_on, departure.from_club_id AS left_club_id
FROM moves arrival JOIN moves departure USING (player_id)
WHERE departure.move_no = arrival.move_no + 1 AND departure.from_club_id != arrival.to_club_id
