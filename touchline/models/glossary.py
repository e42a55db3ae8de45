"""Data types and descriptions of all model columns. Each name has one definition across models."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
DECIMAL = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()

GLOSSARY = {
    # Surrogate keys
    "appearance_player_sk": (TEXT, "Hash of appearance, game and player id."),
    "club_sk": (TEXT, "Hash of the club id."),
    "competition_sk": (TEXT, "Hash of the competition id."),
    "game_sk": (TEXT, "Hash of the game id."),
    "player_appearance_sk": (TEXT, "Hash of player and appearance id."),
    "player_performance_sk": (
        TEXT,
        "Hash of player, club, season and competition name.",
    ),
    "player_sk": (TEXT, "Hash of the player id."),
    "player_transfer_sk": (TEXT, "Hash of player, transfer date and buying club."),
    "player_valuation_sk": (TEXT, "Hash of player and valuation date."),
    # Players
    "player_id": (INTEGER, "The source's id of the player."),
    "player_name": (TEXT, "The player's name, spelled as delivered."),
    "current_club_id": (INTEGER, "The player's club when the record was made."),
    "nationality": (TEXT, "The player's country of citizenship."),
    "position": (TEXT, "The line the player plays in."),
    "sub_position": (TEXT, "The player's role within that line."),
    "foot": (TEXT, "The stronger foot, or Unknown."),
    "height_in_cm": (INTEGER, "Height in centimetres."),
    "date_of_birth": (DATE, "The day the player was born."),
    "age_in_years": (INTEGER, "The year of the run minus the year of birth."),
    "last_season": (
        INTEGER,
        "The latest season the source has seen this player or club in.",
    ),
    # Clubs
    "club_id": (
        INTEGER,
        "The source's id of the club; in facts, of the player's current club.",
    ),
    "name": (TEXT, "The name as delivered; several may share one."),
    "domestic_competition_id": (TEXT, "The club's national league."),
    "total_market_value": (TEXT, "The squad's value as the source writes it."),
    "squad_size": (INTEGER, "Players in the squad."),
    "average_age": (DECIMAL, "Mean age of the squad."),
    "foreigners_number": (INTEGER, "Squad members from abroad."),
    "foreigners_percentage": (DECIMAL, "Squad members from abroad, in percent."),
    "national_team_players": (INTEGER, "Squad members who play for their country."),
    "stadium_name": (TEXT, "The home ground."),
    "stadium_seats": (INTEGER, "Seats at the home ground."),
    "net_transfer_record": (
        TEXT,
        "Fees received minus fees spent, as the source writes it.",
    ),
    "coach_name": (TEXT, "The head coach, or Unknown."),
    "url": (TEXT, "The record's page at the source."),
    # Competitions
    "competition_id": (TEXT, "The source's code of the competition."),
    "country_id": (INTEGER, "The source's id of the host country."),
    "country_name": (TEXT, "The host country; null for international cups."),
    "domestic_league_code": (TEXT, "The code of the host country's top league."),
    "type": (TEXT, "League or cup."),
    "sub_type": (TEXT, "The tier of the league or the kind of cup."),
    "confederation": (TEXT, "The governing confederation."),
    "is_major_national_league": (
        BooleanType(),
        "Whether this is one of the leading leagues.",
    ),
    # Games
    "game_id": (INTEGER, "The source's id of the game."),
    "game_date": (DATE, "The day of the game."),
    "season": (INTEGER, "The year in which the game's season began."),
    "home_club_id": (INTEGER, "The hosts."),
    "away_club_id": (INTEGER, "The visitors."),
    "home_club_goals": (INTEGER, "The hosts' final score."),
    "away_club_goals": (INTEGER, "The visitors' final score."),
    # Appearances
    "appearance_id": (TEXT, "The source's id of one player's part in one game."),
    "appearance_date": (DATE, "The day the player played."),
    "appearance_age_in_years": (
        INTEGER,
        "The year of the game minus the year of birth.",
    ),
    "player_club_id": (INTEGER, "The club played for; 0 if none was given."),
    "club_name": (TEXT, "The name of the club played for, or Unknown."),
    "competition_name": (TEXT, "The name of the appearance's competition."),
    "competition_type": (TEXT, "Whether that competition is a league or a cup."),
    "yellow_cards": (INTEGER, "Cautions in the game."),
    "red_cards": (INTEGER, "Dismissals in the game."),
    "goals": (INTEGER, "Goals in the game."),
    "assists": (INTEGER, "Assists in the game."),
    "minutes_played": (INTEGER, "Minutes on the field."),
    "home_away": (TEXT, "The player's side: home, or otherwise away."),
    "outcome": (TEXT, "The winning side: home or away, or otherwise draw."),
    "player_win_loss": (
        TEXT,
        "The outcome for the player: player_win, player_loss or draw.",
    ),
    # Season performance
    "total_appearances": (INTEGER, "Appearances in the season and competition."),
    "total_yellow_cards": (INTEGER, "Cautions in those appearances."),
    "total_red_cards": (INTEGER, "Dismissals in those appearances."),
    "total_goals": (INTEGER, "Goals in those appearances."),
    "total_assists": (INTEGER, "Assists in those appearances."),
    "total_minutes_played": (INTEGER, "Minutes in those appearances; always positive."),
    "avg_mins_per_appearance": (
        DecimalType(10, 0),
        "Minutes over appearances, rounded.",
    ),
    "avg_goals_per_90_mins": (
        DecimalType(10, 1),
        "Goals per 90 minutes played, rounded.",
    ),
    "games_won": (INTEGER, "Appearances on the winning side."),
    "games_lost": (INTEGER, "Appearances on the losing side."),
    "games_drawn": (INTEGER, "Appearances in draws and in games without a score."),
    # Transfers and valuations
    "from_club_id": (INTEGER, "The selling club."),
    "to_club_id": (INTEGER, "The buying club."),
    "from_club_name": (TEXT, "The selling club's name; null if the club is not known."),
    "to_club_name": (TEXT, "The buying club's name; null if the club is not known."),
    "transfer_date": (DATE, "The day of the move."),
    "transfer_date_key": (INTEGER, "The day of the move as a calendar key."),
    "transfer_season": (
        TEXT,
        "A season label: free text in transfers, derived in the calendar.",
    ),
    "transfer_fee": (
        DECIMAL,
        "The fee in euros; 0 for a free transfer, null if not known.",
    ),
    "market_value_in_eur": (
        DECIMAL,
        "The player's estimated value in euros at the time.",
    ),
    "valuation_date": (DATE, "The day of the estimate."),
    # Calendar
    "date_key": (INTEGER, "The day as the number yyyyMMdd."),
    "date_day": (DATE, "The day."),
    # Lineage
    "loaded_timestamp": (TIMESTAMP, "When the raw row was loaded, in UTC."),
    "source_file": (TEXT, "The file the raw row came from."),
    "appearance_loaded_timestamp": (
        TIMESTAMP,
        "When this version of the appearance was loaded.",
    ),
    "first_appearance_loaded_timestamp": (
        TIMESTAMP,
        "When the earliest of the appearances was loaded.",
    ),
    "transfer_loaded_timestamp": (TIMESTAMP, "When the transfer was loaded."),
    "transfer_source_file": (TEXT, "The file the transfer came from."),
}


def contract(column_names: str) -> StructType:
    """Build a schema from whitespace-separated column names, with descriptions as column comments."""
    fields = []
    for name in column_names.split():
        data_type, description = GLOSSARY[name]
        fields.append(StructField(name, data_type, metadata={"comment": description}))
    return StructType(fields)
