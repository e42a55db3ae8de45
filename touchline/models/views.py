"""SQL definitions of the view models, for persisting in a catalog.

A DataFrame cannot outlive its session, so each of these models is defined both as a DataFrame and
in SQL. Tests verify that the two definitions return the same rows.
"""

from collections.abc import Callable
from datetime import date

from touchline.functions.keys import surrogate_key_sql
from touchline.models.definitions import Model
from touchline.models.staging import NO_CLUB_ID, UNKNOWN

# Model name -> (FROM clause, derived column expressions). Other columns are selected by name.
_VIEWS = {
    "stg_appearances": (
        """{raw_appearances} own
           SEMI JOIN {raw_clubs} club ON coalesce(player_club_id, {no_club}) = club.club_id
           SEMI JOIN {raw_players} player ON own.player_id = player.player_id""",
        {
            "appearance_player_sk": surrogate_key_sql(
                "appearance_id", "game_id", "player_id"
            ),
            "player_club_id": f"coalesce(player_club_id, {NO_CLUB_ID})",
            "appearance_date": "date",
        },
    ),
    "stg_games": (
        """{raw_games}
           SEMI JOIN {raw_clubs} home ON home_club_id = home.club_id
           SEMI JOIN {raw_clubs} away ON away_club_id = away.club_id""",
        {"game_sk": surrogate_key_sql("game_id"), "game_date": "date"},
    ),
    "stg_players": (
        "{raw_players}",
        {
            "player_sk": surrogate_key_sql("player_id"),
            "player_name": "name",
            "nationality": "country_of_citizenship",
            "foot": f"coalesce(foot, '{UNKNOWN}')",
            "age_in_years": "bigint({run_year} - year(date_of_birth))",
        },
    ),
    "stg_transfers": (
        "{raw_transfers}",
        {
            "player_transfer_sk": surrogate_key_sql(
                "player_id", "transfer_date", "to_club_id"
            )
        },
    ),
    "stg_player_valuations": (
        "{raw_player_valuations}",
        {
            "player_valuation_sk": surrogate_key_sql("player_id", "date"),
            "valuation_date": "date",
        },
    ),
    "stg_clubs": (
        "{raw_clubs}",
        {
            "club_sk": surrogate_key_sql("club_id"),
            "coach_name": f"coalesce(coach_name, '{UNKNOWN}')",
        },
    ),
    "stg_competitions": (
        "{raw_competitions}",
        {"competition_sk": surrogate_key_sql("competition_id")},
    ),
    "int_players": ("{stg_players}", {}),
    "int_clubs": ("{stg_clubs}", {}),
    "int_competitions": ("{stg_competitions}", {}),
    "int_player_transfers": (
        """{stg_transfers} own
           LEFT JOIN {stg_players} player ON own.player_id = player.player_id
           LEFT JOIN {stg_clubs} seller ON from_club_id = seller.club_id
           LEFT JOIN {stg_clubs} buyer ON to_club_id = buyer.club_id""",
        {
            "player_id": "own.player_id",
            "last_season": "player.last_season",
            "from_club_name": "seller.name",
            "to_club_name": "buyer.name",
            "transfer_loaded_timestamp": "own.loaded_timestamp",
            "transfer_source_file": "own.source_file",
        },
    ),
}


def build_view_query(
    model: Model, resolve_table_name: Callable[[str], str], run_date: date
) -> str:
    """Build a view model's query, mapping parents to catalog names with `resolve_table_name`."""
    from_clause, derived_cols = _VIEWS[model.name]
    select_list = ", ".join(
        f"{derived_cols.get(name, name)} AS {name}" for name in model.contract.names
    )
    parent_tables = {parent: resolve_table_name(parent) for parent in model.parents}
    return f"SELECT {select_list} FROM {from_clause}".format(
        **parent_tables, no_club=NO_CLUB_ID, run_year=run_date.year
    )
