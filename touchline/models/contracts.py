"""Schema contracts defining each model's output columns and their order."""

from touchline.models.glossary import contract

APPEARANCES = contract("""
    appearance_player_sk appearance_id game_id player_id player_club_id competition_id player_name
    appearance_date yellow_cards red_cards goals assists minutes_played loaded_timestamp source_file
""")
GAMES = contract("""
    game_sk game_id competition_id home_club_id away_club_id season game_date
    home_club_goals away_club_goals loaded_timestamp source_file
""")
PLAYERS = contract("""
    player_sk player_id current_club_id player_name nationality position sub_position foot
    height_in_cm date_of_birth age_in_years last_season loaded_timestamp source_file
""")
TRANSFERS = contract("""
    player_transfer_sk player_id from_club_id to_club_id transfer_date transfer_season
    transfer_fee market_value_in_eur loaded_timestamp source_file
""")
VALUATIONS = contract("""
    player_valuation_sk player_id current_club_id valuation_date market_value_in_eur
    loaded_timestamp source_file
""")
CLUBS = contract("""
    club_sk club_id domestic_competition_id name total_market_value squad_size average_age
    foreigners_number foreigners_percentage national_team_players stadium_name stadium_seats
    net_transfer_record coach_name last_season loaded_timestamp source_file url
""")
COMPETITIONS = contract("""
    competition_sk competition_id country_id domestic_league_code name type sub_type country_name
    confederation is_major_national_league loaded_timestamp source_file url
""")

PLAYER_APPEARANCES = contract("""
    player_appearance_sk player_name club_name date_of_birth appearance_date
    appearance_age_in_years season yellow_cards red_cards goals assists minutes_played
    home_club_goals away_club_goals home_away outcome player_win_loss
    competition_name competition_type player_id club_id game_id appearance_id
    home_club_id away_club_id appearance_loaded_timestamp
""")
PLAYER_TRANSFERS = contract("""
    player_transfer_sk from_club_name to_club_name transfer_date transfer_season transfer_fee
    market_value_in_eur player_name nationality position sub_position foot height_in_cm
    date_of_birth age_in_years last_season player_id from_club_id to_club_id
    transfer_loaded_timestamp transfer_source_file
""")

PLAYER_DIMENSION = contract("""
    player_sk player_id player_name nationality sub_position foot age_in_years last_season
    loaded_timestamp
""")
CLUB_DIMENSION = contract("club_sk club_id name loaded_timestamp")
COMPETITION_DIMENSION = contract("""
    competition_sk competition_id name type sub_type country_name loaded_timestamp
""")
CALENDAR = contract("date_key date_day transfer_season")
PERFORMANCE_FACT = contract("""
    player_performance_sk player_id club_id season competition_name total_appearances
    total_yellow_cards total_red_cards total_goals total_assists total_minutes_played
    avg_mins_per_appearance avg_goals_per_90_mins games_won games_lost games_drawn
    first_appearance_loaded_timestamp
""")
TRANSFER_FACT = contract("""
    player_transfer_sk player_id from_club_id to_club_id transfer_date_key transfer_date
    transfer_fee market_value_in_eur transfer_season transfer_loaded_timestamp
""")
