"""Schemas and readers for the seven raw tables."""

from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.frames import timestamp_ntz_literal
from touchline.storage.namespace import Namespace

MONEY = "decimal(18,2)"

# Source columns and data types of each raw table, in file order.
RAW_COLUMNS = {
    "raw_appearances": {
        "appearance_id": "string",
        "game_id": "bigint",
        "player_id": "bigint",
        "player_club_id": "bigint",
        "competition_id": "string",
        "player_name": "string",
        "date": "date",
        "yellow_cards": "bigint",
        "red_cards": "bigint",
        "goals": "bigint",
        "assists": "bigint",
        "minutes_played": "bigint",
    },
    "raw_games": {
        "game_id": "bigint",
        "competition_id": "string",
        "home_club_id": "bigint",
        "away_club_id": "bigint",
        "season": "bigint",
        "date": "date",
        "home_club_goals": "bigint",
        "away_club_goals": "bigint",
    },
    "raw_players": {
        "player_id": "bigint",
        "current_club_id": "bigint",
        "name": "string",
        "country_of_citizenship": "string",
        "position": "string",
        "sub_position": "string",
        "foot": "string",
        "height_in_cm": "bigint",
        "date_of_birth": "date",
        "last_season": "bigint",
    },
    "raw_transfers": {
        "player_id": "bigint",
        "from_club_id": "bigint",
        "to_club_id": "bigint",
        "transfer_date": "date",
        "transfer_season": "string",
        "transfer_fee": MONEY,
        "market_value_in_eur": MONEY,
    },
    "raw_player_valuations": {
        "player_id": "bigint",
        "current_club_id": "bigint",
        "date": "date",
        "market_value_in_eur": MONEY,
    },
    "raw_clubs": {
        "club_id": "bigint",
        "domestic_competition_id": "string",
        "name": "string",
        "total_market_value": "string",
        "squad_size": "bigint",
        "average_age": "decimal(18,2)",
        "foreigners_number": "bigint",
        "foreigners_percentage": "decimal(18,2)",
        "national_team_players": "bigint",
        "stadium_name": "string",
        "stadium_seats": "bigint",
        "net_transfer_record": "string",
        "coach_name": "string",
        "last_season": "bigint",
        "url": "string",
    },
    "raw_competitions": {
        "competition_id": "string",
        "country_id": "bigint",
        "domestic_league_code": "string",
        "name": "string",
        "type": "string",
        "sub_type": "string",
        "country_name": "string",
        "confederation": "string",
        "is_major_national_league": "boolean",
        "url": "string",
    },
}

# Tables whose first column is an ID. Transfers and valuations have no ID column.
TABLES_WITH_ID = (
    "raw_appearances",
    "raw_games",
    "raw_players",
    "raw_clubs",
    "raw_competitions",
)

# Columns added to every raw table during ingestion.
LINEAGE_COLUMNS = {"loaded_timestamp": "timestamp_ntz", "source_file": "string"}

Tables = Mapping[str, DataFrame]


def raw_schema(name: str) -> str:
    """Return a raw table's schema as a DDL string, including the lineage columns."""
    columns = RAW_COLUMNS[name] | LINEAGE_COLUMNS
    return ", ".join(f"{column} {data_type}" for column, data_type in columns.items())


def scan_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table from its latest commit or plain Parquet at `<folder>/<name>.parquet`."""
    return Namespace(spark, folder).read(name, raw_schema(name))


class RawTables(Tables):
    """A mapping of the raw tables in a folder, keyed by name and opened lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.namespace = Namespace(spark, folder)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_COLUMNS:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = self.namespace.read(name, raw_schema(name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_COLUMNS)

    def __len__(self) -> int:
        return len(RAW_COLUMNS)


def raw_tables(spark: SparkSession, source: Tables | str) -> Tables:
    """Resolve a job's input, either a folder path or a table mapping, to its raw tables."""
    return RawTables(spark, source) if isinstance(source, str) else source


def filter_by_load_time(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep rows loaded from `start` (inclusive) to `end` (exclusive). None means unbounded."""
    if start:
        df = df.where(f"loaded_timestamp >= {timestamp_ntz_literal(start)}")
    if end:
        df = df.where(f"loaded_timestamp < {timestamp_ntz_literal(end)}")
    return df


def raw_tables_as_of(
    raw: Tables,
    cutoff: datetime,
    names: Iterable[str] = ("raw_appearances", "raw_games"),
) -> Tables:
    """Return the raw tables, with those in `names` limited to rows loaded before `cutoff`."""
    return ChainMap(
        {name: filter_by_load_time(raw[name], None, cutoff) for name in names}, raw
    )
