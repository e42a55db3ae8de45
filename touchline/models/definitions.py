"""Warehouse model definitions (inputs, contracts and materialisation) in dependency order."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from touchline.models import contracts, direct, gold, intermediate, staging

VIEW = "view"
TABLE = "table"
INCREMENTAL = "incremental"

LAYER_BY_PREFIX = {
    "raw": "source",
    "stg": "staging",
    "int": "intermediate",
    "dim": "gold",
    "fct": "gold",
}
LAYER_NAMES = tuple(dict.fromkeys(LAYER_BY_PREFIX.values()))


def get_layer(name: str) -> str:
    """Return the layer of a raw table or model based on its name prefix."""
    return LAYER_BY_PREFIX[name.split("_")[0]]


@dataclass(frozen=True)
class Model:
    """A warehouse model, named after its `build` function, which takes the parent DataFrames.

    A model without parents is a seed, and its `build` takes the SparkSession. `from_raw` produces
    the same rows more cheaply from the raw tables when no upstream model is needed. An incremental
    model is driven by its first parent and stores that parent's load time in `high_water_column`.
    """

    build: Callable[..., DataFrame]
    parents: tuple[str, ...]
    contract: StructType
    stored_as: str = VIEW
    takes_run_date: bool = False
    from_raw: Callable[..., DataFrame] | None = None
    high_water_column: str | None = None
    partition_by: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.build.__name__

    @property
    def layer(self) -> str:
        return get_layer(self.name)

    @property
    def source(self) -> str:
        """The raw source table, found by following each model's first parent upstream."""
        first_parent = self.parents[0]
        return MODELS[first_parent].source if first_parent in MODELS else first_parent

    @property
    def key(self) -> str:
        return self.contract.names[0]

    @property
    def description(self) -> str:
        return (self.build.__doc__ or "").split("\n")[0]


_MODELS = (
    Model(
        staging.stg_appearances,
        ("raw_appearances", "raw_clubs", "raw_players"),
        contracts.APPEARANCES,
    ),
    Model(staging.stg_games, ("raw_games", "raw_clubs"), contracts.GAMES),
    Model(
        staging.stg_players, ("raw_players",), contracts.PLAYERS, takes_run_date=True
    ),
    Model(staging.stg_transfers, ("raw_transfers",), contracts.TRANSFERS),
    Model(
        staging.stg_player_valuations, ("raw_player_valuations",), contracts.VALUATIONS
    ),
    Model(staging.stg_clubs, ("raw_clubs",), contracts.CLUBS),
    Model(staging.stg_competitions, ("raw_competitions",), contracts.COMPETITIONS),
    Model(intermediate.int_players, ("stg_players",), contracts.PLAYERS),
    Model(intermediate.int_clubs, ("stg_clubs",), contracts.CLUBS),
    Model(intermediate.int_competitions, ("stg_competitions",), contracts.COMPETITIONS),
    Model(
        intermediate.int_player_appearances,
        (
            "stg_appearances",
            "stg_players",
            "stg_clubs",
            "stg_competitions",
            "stg_games",
        ),
        contracts.PLAYER_APPEARANCES,
        INCREMENTAL,
        from_raw=direct.enriched_appearances,
        high_water_column="appearance_loaded_timestamp",
    ),
    Model(
        intermediate.int_player_transfers,
        ("stg_transfers", "stg_players", "stg_clubs"),
        contracts.PLAYER_TRANSFERS,
    ),
    Model(gold.dim_players, ("int_players",), contracts.PLAYER_DIMENSION, TABLE),
    Model(gold.dim_clubs, ("int_clubs",), contracts.CLUB_DIMENSION, TABLE),
    Model(
        gold.dim_competitions,
        ("int_competitions",),
        contracts.COMPETITION_DIMENSION,
        TABLE,
    ),
    Model(gold.dim_transfer_date, (), contracts.CALENDAR, TABLE),
    Model(
        gold.fct_player_performance,
        ("int_player_appearances",),
        contracts.PERFORMANCE_FACT,
        TABLE,
        from_raw=direct.performance_fact,
        partition_by=("season",),
    ),
    Model(
        gold.fct_player_transfers,
        ("int_player_transfers",),
        contracts.TRANSFER_FACT,
        TABLE,
        from_raw=direct.transfer_fact,
    ),
)

MODELS = {model.name: model for model in _MODELS}


def _known(names: Iterable[str]) -> set[str]:
    names = set(names)
    if unknown := names - MODELS.keys():
        raise ValueError(f"no such model: {', '.join(sorted(unknown))}")
    return names


def group_by_layer(names: Iterable[str]) -> list[list[str]]:
    """Group models by layer, in build order. Models in the same layer never depend on each other."""
    selected = _known(names)
    layers = dict.fromkeys(MODELS[name].layer for name in MODELS if name in selected)
    return [
        [name for name in MODELS if name in selected and get_layer(name) == layer]
        for layer in layers
    ]


def with_dependents(names: Iterable[str]) -> list[str]:
    """Return the named models and all their transitive dependents, in build order."""
    affected = _known(names)
    for model in _MODELS:
        if affected.intersection(model.parents):
            affected.add(model.name)
    return [name for name in MODELS if name in affected]
