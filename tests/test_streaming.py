"""Test that streaming results are independent of arrival order, batching and restarts."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import VALUATION_HEADER
from tests.support import assert_matches_sql, collect_sorted_rows, write_files
from touchline.frames import local_frame
from touchline.ingest.loader import RawTableLoader
from touchline.jobs import JOBS
from touchline.sources.raw import scan_source
from touchline.storage.table import Table
from touchline.streaming.landing import stream_ingest_valuations
from touchline.streaming.matching import AppearanceGameJoiner, stream_match_appearances


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("stream_upsert_appearances", "raw_appearances"),
        ("stream_player_totals", "raw_appearances"),
        ("stream_load_quality", "raw_appearances"),
        ("stream_current_valuations", "raw_player_valuations"),
    ],
)
def test_handles_out_of_order_rows(spark, odd_dir, tmp_path, target, name, source):
    inbox = tmp_path / "inbox"
    source_df = scan_source(spark, odd_dir, source).withColumn(
        "wave", F.floor(F.rand(1) * 3)
    )
    for batch_id in range(3):
        source_df.where(f"wave = {batch_id}").drop("wave").write.parquet(
            f"{inbox}/{source}/{batch_id}"
        )
        result_df = JOBS[name](spark, odd_dir, target, inbox=str(inbox))
        assert not result_df.isEmpty()
    assert_matches_sql(result_df, odd_dir, name)


def test_join_state_retains_only_pending_rows(spark, tmp_path, target):
    def process_batch(day_offset: int, **game_ids: list[int]) -> list[tuple]:
        loaded_at = datetime(2024, 1, 1) + timedelta(day_offset)
        for name, ids in game_ids.items():
            rows = [(game_id, loaded_at) for game_id in ids]
            batch_df = local_frame(
                spark, rows, "game_id bigint, loaded_timestamp timestamp_ntz"
            )
            batch_df.write.parquet(f"{tmp_path}/inbox/raw_{name}/{day_offset}")
        result_df = stream_match_appearances(
            spark, "", target, inbox=f"{tmp_path}/inbox"
        )
        return collect_sorted_rows(result_df, "game_id", "matched")

    assert process_batch(0, appearances=[1, 2, 3], games=[1]) == [(1, True)]
    assert process_batch(90, games=[2]) == [(1, True), (2, True)]
    assert process_batch(91, appearances=[5], games=[4]) == [
        (1, True),
        (2, True),
        (3, False),
    ]
    joiner = AppearanceGameJoiner(Table(spark, target))
    assert collect_sorted_rows(joiner.waiting_games(), "game_id") == [(2,), (4,)]
    assert collect_sorted_rows(joiner.waiting_appearances(), "game_id") == [(5,)]


def test_stream_ingestion_continues_after_malformed_file(spark, tmp_path: Path, target):
    # The second file contains a synthetic malformed record.
    for file_number, record in enumerate(["1,,,", "one,,,", "3,,,"], 1):
        files = {
            f"player_valuations_{file_number}.csv": f"{VALUATION_HEADER}\n{record}",
            "x_1.csv": "y",
        }
        stored_df = stream_ingest_valuations(
            spark, write_files(tmp_path / "landing", files), target
        )
    assert collect_sorted_rows(stored_df, "player_id") == [(1,), (3,)]
    assert [
        status
        for _, status in collect_sorted_rows(
            RawTableLoader(spark, target).log(), "file_name", "status"
        )
    ] == [
        "loaded",
        "bad_record",
        "loaded",
    ]
