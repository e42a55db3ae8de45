"""End-to-end refresh job: ingest landed files into the raw tables, then rebuild the models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from touchline.defaults import RUN_TIME
from touchline.frames import run_concurrently
from touchline.ingest.loader import RawTableLoader
from touchline.plans.migration import clone_tables
from touchline.plans.warehouse import Warehouse
from touchline.sources.landing import open_landing
from touchline.sources.raw import TABLES_WITH_ID, RawTables
from touchline.storage.scratch import new_scratch_path


def refresh_from_landing(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    target: str | None = None,
    loaded_at: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest newly landed files, rebuild all models and return the performance fact table.

    The raw tables are stored in `<target>/raw` and initialized from those in `data_dir`. Files are
    read from `landing`, which defaults to the archive in `data_dir`, and each file's load result is
    written to `<target>/reports/landed_files`. A full refresh is used because a new player, club or
    game can make previously excluded appearances valid.
    """
    target = target or new_scratch_path(spark)
    raw_dir = f"{target}/raw"
    landing_dir, _ = run_concurrently(
        spark,
        lambda: open_landing(spark, landing or data_dir),
        lambda: clone_tables(spark, RawTables(spark, data_dir), raw_dir),
    )
    load_report_df = RawTableLoader(spark, raw_dir, merged=TABLES_WITH_ID).load(
        landing_dir, loaded_at
    )

    warehouse = Warehouse(spark, raw_dir, target, loaded_at.date())
    warehouse.record(
        "landed_files",
        load_report_df,
        "What the latest refresh did with each landed file.",
    )
    warehouse.build(full_refresh=True)
    return warehouse["fct_player_performance"]
