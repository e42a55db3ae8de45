"""Join the appearance and game streams, either of which may lag behind the other.

A stream-stream outer join would keep every appearance in state, matched or not, and send all rows
for a game to one task. Since each game arrives only once, an appearance can be emitted as soon as
its game is known. Only pending appearances and recent games are buffered, and each micro-batch is a
regular batch join with adaptive query execution.
"""

from dataclasses import dataclass, field
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline.frames import local_frame, named_exprs, union_all
from touchline.operators.joins import lookup
from touchline.storage.files import Location
from touchline.storage.table import Properties, Table, open_table
from touchline.streaming.feed import DEFAULT_BACKFILL_BATCHES, open_feed
from touchline.streaming.sinks import write_batches

MAX_JOIN_DELAY = timedelta(days=90)

_APPEARANCE_COLUMNS = ("appearance_id", "player_id", "game_id")
_GAME_COLUMNS = ("season", "home_club_goals", "away_club_goals")
_APPEARANCE_SCHEMA = """
    appearance_id string, player_id bigint, game_id bigint, appearance_loaded timestamp_ntz
"""
_GAME_SCHEMA = """
    game_id bigint, game_loaded timestamp_ntz,
    season bigint, home_club_goals bigint, away_club_goals bigint
"""
# Maps each stream's load time column to the one on the other side of the join.
_OPPOSITE_LOAD_TIME_COLUMN = {
    "appearance_loaded": "game_loaded",
    "game_loaded": "appearance_loaded",
}


@dataclass(frozen=True)
class AppearanceGameJoiner:
    """Appends each appearance to `table`, joined to its game if loaded at most `patience` apart.

    Each stream must arrive in load order; its latest load time is its watermark. The buffered rows
    and both watermarks are committed atomically with the results.
    """

    table: Table
    patience: timedelta = MAX_JOIN_DELAY
    _written: list[str] = field(default_factory=list, init=False)

    def writer(self, appearances: DataFrame, games: DataFrame) -> DataStreamWriter:
        streams = [
            appearances.selectExpr(
                *_APPEARANCE_COLUMNS, "loaded_timestamp AS appearance_loaded"
            ),
            games.selectExpr(
                "game_id", "loaded_timestamp AS game_loaded", *_GAME_COLUMNS
            ),
        ]
        self.table.declare(self._leftovers().schema)
        return write_batches(union_all(streams), self.table, self._advance, "append")

    def waiting_appearances(self) -> DataFrame:
        """Return the buffered appearances whose game may still arrive within the join window."""
        return self._read(
            self.table.current().properties.get("appearances"), _APPEARANCE_SCHEMA
        )

    def waiting_games(self) -> DataFrame:
        """Return the buffered games that a later appearance may still match."""
        state = self.table.current().properties
        games = self._read(state.get("games"), _GAME_SCHEMA)
        return games.where(~self._overdue("game_loaded", state))

    def close(self) -> None:
        """Provisionally append pending appearances as unmatched; the next batch retracts them."""
        self.table.append(self._leftovers(), provisional=True)

    def _advance(self, batch_df: DataFrame, properties: Properties) -> None:
        watermarks = Observation()
        watermark_exprs = named_exprs(
            **{
                column: f"string(max({column}))"
                for column in _OPPOSITE_LOAD_TIME_COLUMN
            }
        )
        events_df = union_all([self.waiting_games(), batch_df]).observe(
            watermarks, *watermark_exprs
        )
        state = {**self.table.current().properties, **properties}
        state["games"] = self._store(events_df.where("game_loaded IS NOT NULL"))
        state |= {
            column: watermark
            for column, watermark in watermarks.get.items()
            if watermark
        }

        pending_df = self.waiting_appearances()
        incoming_df = batch_df.where("appearance_loaded IS NOT NULL").select(
            pending_df.columns
        )
        games = self._read(state["games"], _GAME_SCHEMA)
        joined_df = lookup(pending_df.union(incoming_df), games, "game_id")
        is_resolved = F.expr("game_id IS NULL OR game_loaded IS NOT NULL")
        should_emit = is_resolved | self._overdue("appearance_loaded", state)
        state["appearances"] = self._store(joined_df.where(~should_emit))
        self.table.append(self._results(joined_df.where(should_emit)), state)
        # Only the two latest state folders written by this run are still needed.
        while len(self._written) > 2:
            stale_dir = Location(
                self.table.spark, f"{self.table.path}/{self._written.pop(0)}"
            )
            stale_dir.file_system.delete(stale_dir.hadoop_path, True)

    def _overdue(self, time_column: str, state: Properties) -> Column:
        watermark = F.lit(state.get(_OPPOSITE_LOAD_TIME_COLUMN[time_column])).cast(
            "timestamp_ntz"
        )
        return F.coalesce(F.col(time_column) + self.patience < watermark, F.lit(False))

    def _store(self, df: DataFrame) -> str:
        folder = f"_waiting/{uuid4().hex}"
        df.write.parquet(f"{self.table.path}/{folder}")
        self._written.append(folder)
        return folder

    def _read(self, folder: str | None, schema: str) -> DataFrame:
        if folder is None:
            return local_frame(self.table.spark, [], schema)
        return self.table.spark.read.schema(schema).parquet(
            f"{self.table.path}/{folder}"
        )

    def _leftovers(self) -> DataFrame:
        empty_games = self._read(None, _GAME_SCHEMA)
        return self._results(lookup(self.waiting_appearances(), empty_games, "game_id"))

    def _results(self, joined_df: DataFrame) -> DataFrame:
        in_window = (
            F.abs(F.col("game_loaded") - F.col("appearance_loaded")) <= self.patience
        )
        return joined_df.withColumn(
            "matched", F.coalesce(in_window, F.lit(False))
        ).selectExpr(
            *_APPEARANCE_COLUMNS,
            "appearance_loaded",
            "matched",
            *[
                f"if(matched, {name}, NULL) AS {name}"
                for name in ("game_loaded", *_GAME_COLUMNS)
            ],
        )


def stream_match_appearances(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    inbox: str | None = None,
    waves: int = DEFAULT_BACKFILL_BATCHES,
    patience: timedelta = MAX_JOIN_DELAY,
) -> DataFrame:
    """Append each appearance with its game, or as unmatched if none is loaded within `patience`.

    A backfill ends by reporting all pending appearances as unmatched, until a later run brings
    more rows. With an `inbox`, they stay buffered.
    """
    joiner = AppearanceGameJoiner(open_table(spark, target), patience)
    columns = {
        "raw_appearances": _APPEARANCE_COLUMNS,
        "raw_games": ("game_id", *_GAME_COLUMNS),
    }
    feed = open_feed(joiner.table, data_dir, columns, inbox, waves)
    feed.run(joiner.writer(*map(feed.stream, columns)))
    if not inbox:
        joiner.close()
    return joiner.table.read()
