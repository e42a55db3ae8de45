WITH seasons AS {{player_seasons}}
SELECT now.* EXCLUDE (wins), now.goals * 90 / now.minutes AS goals_per_90,
       now.assists * 90 / now.minutes AS assists_per_90, was.season AS previous_season,
       now.goals - was.goals AS goals_change, now.minutes - was.minutes AS minutes_change
FROM seasons now
ASOF LEFT JOIN seasons was ON was.player_id = now.player_id AND was.season < now.season
