"""Test ingestion from directories on disk. All files, including malformed ones, are synthetic."""

from datetime import datetime

import pytest

from tests.odd_tables import PLAYER_HEADER, VALUATION_HEADER
from tests.support import (
    SimulatedFailure,
    make_landing_lines,
    collect_sorted_rows,
    stop_once,
    write_files,
    write_tables,
)
from touchline.ingest.inference import reload_named_tables, reload_with_inferred_schema
from touchline.ingest.loader import RawTableLoader
from touchline.ingest.loads import (
    load_landing_zone,
    reload_table,
    upsert_players_from_landing,
)
from touchline.ingest.validation import landing_bad_records
from touchline.profiling.files import profile_landing_files
from touchline.session import session_settings
from touchline.sources.landing import open_landing
from touchline.storage.table import Table

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "2k",
    "spark.sql.files.openCostInBytes": "1",
}


def valuations_csv(*players: object) -> str:
    return "\n".join(
        [VALUATION_HEADER, *(f"{player},1,2024-01-01,5" for player in players)]
    )


def test_rerun_loads_only_new_and_corrected_files(spark, tmp_path, target):
    files = {
        "player_valuations_1.csv": valuations_csv(1, 1).replace("\n", "\r\n"),
        "player_valuations_2.csv": valuations_csv(2, "two"),
        "player_valuations_3.csv": "",
        "_player_valuations_4.csv": valuations_csv(4),
        "notes.txt": "hello",
    }
    landing_dir = write_files(tmp_path / "landing", files)
    first_load_ts = datetime(2030, 1, 1)
    second_load_ts = datetime(2030, 2, 1)
    assert collect_sorted_rows(
        load_landing_zone(spark, landing_dir, target, first_load_ts).drop("table_name")
    ) == [
        ("notes.txt", "ignored", 0),
        ("player_valuations_1.csv", "loaded", 2),
        ("player_valuations_2.csv", "bad_record", 0),
        ("player_valuations_3.csv", "empty", 0),
    ]

    write_files(tmp_path / "landing", {"player_valuations_2.csv": valuations_csv(2)})
    report_df = load_landing_zone(spark, landing_dir, target, second_load_ts)
    assert collect_sorted_rows(
        report_df.where("status LIKE '%loaded'"), "status", "rows_loaded"
    ) == [
        ("already_loaded", 0),
        ("loaded", 1),
    ]
    stored_df = Table(spark, f"{target}/raw_player_valuations").read()
    assert collect_sorted_rows(
        stored_df, "player_id", "loaded_timestamp", "source_file"
    ) == [
        (1, first_load_ts, "player_valuations_1.csv"),
        (1, first_load_ts, "player_valuations_1.csv"),
        (2, second_load_ts, "player_valuations_2.csv"),
    ]
    rejected_df = RawTableLoader(spark, target).log().where("status = 'bad_record'")
    assert collect_sorted_rows(rejected_df, "file_name") == [
        ("player_valuations_2.csv",)
    ]


def test_rerun_completes_load_interrupted_between_tables(spark, tmp_path, target):
    files = {
        "player_valuations_1.csv": valuations_csv(1),
        "players_1.csv": f"{PLAYER_HEADER}\n1,,,,,,,,,",
    }
    landing_dir = write_files(tmp_path / "landing", files)
    with stop_once(lambda table: table.path.endswith("raw_players")), pytest.raises(
        SimulatedFailure
    ):
        load_landing_zone(spark, landing_dir, target)
    assert collect_sorted_rows(
        load_landing_zone(spark, landing_dir, target), "file_name", "status"
    ) == [
        ("player_valuations_1.csv", "already_loaded"),
        ("players_1.csv", "loaded"),
    ]
    for name in ("raw_players", "raw_player_valuations"):
        assert Table(spark, f"{target}/{name}").read().count() == 1


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    players = ["x" if i in (0, 250, 599) else i for i in range(600)]
    landing_dir = write_files(
        tmp_path, {"player_valuations_1.csv": "\n" + valuations_csv(*players)}
    )
    with session_settings(spark, SMALL_SPLITS):
        assert collect_sorted_rows(
            landing_bad_records(spark, landing_dir), "line_no"
        ) == [(3,), (253,), (602,)]


def test_upsert_keeps_last_record_across_input_splits_and_is_idempotent(
    spark, odd_dir, tmp_path, target
):
    lines = [PLAYER_HEADER, *(f"1,{club_id},,,,,,,," for club_id in range(800))]
    landing_dir = write_files(tmp_path / "landing", {"players_1.csv": "\n".join(lines)})
    with session_settings(spark, SMALL_SPLITS):
        merged_df = upsert_players_from_landing(spark, odd_dir, landing_dir, target)
    changed_df = merged_df.where("action != 'kept'")
    assert collect_sorted_rows(
        changed_df, "player_id", "current_club_id", "action"
    ) == [(1, 799, "updated")]
    rerun_df = upsert_players_from_landing(
        spark, odd_dir, landing_dir, target, datetime(2031, 1, 1)
    )
    assert collect_sorted_rows(rerun_df.drop("action")) == collect_sorted_rows(
        merged_df.drop("action")
    )


def test_large_archived_file_is_extracted_in_parallel_and_preserves_line_order(
    spark, tmp_path
):
    lines = [f"{i},é\r" for i in range(500)]
    input_dir = write_tables(
        tmp_path, landing_lines=make_landing_lines({"a b%2F=é*_1.csv": lines})[::-1]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        landing = open_landing(spark, input_dir)
    lines_df = landing.lines(landing.names())
    assert len(lines_df.inputFiles()) > 4
    assert [(name, text) for name, _, text in collect_sorted_rows(lines_df)] == [
        ("a b%2F=é*_1.csv", line) for line in lines
    ]


def test_aborted_reload_preserves_existing_table(spark, tmp_path, target):
    valid_dir = write_files(
        tmp_path / "good", {"events_1.csv": "minute,kind\n5,goal\nNULL,card"}
    )
    malformed_dir = write_files(tmp_path / "bad", {"events_2.csv": "minute\n5\n6,7"})
    reload_with_inferred_schema(spark, valid_dir, target)
    assert reload_with_inferred_schema(spark, malformed_dir, target).isEmpty()
    stored_df = Table(spark, f"{target}/raw_events").read()
    assert collect_sorted_rows(stored_df, "minute", "kind") == [
        (None, "card"),
        (5, "goal"),
    ]


def test_only_readable_files_get_column_profiles(spark, tmp_path, target):
    files = {
        "a.csv": 'n,t\n1,x\n"1",NULL\n2,x',
        "broken.csv": 'n\n"1',
        "nothing.csv": "",
    }
    overview_df = profile_landing_files(
        spark, write_files(tmp_path / "landing", files), target
    )
    assert collect_sorted_rows(overview_df, "status") == [
        ("empty",),
        ("profiled",),
        ("unreadable",),
    ]
    assert collect_sorted_rows(Table(spark, f"{target}/columns").read()) == [
        ("a.csv", 1, "n", "bigint", 0, 2),
        ("a.csv", 2, "t", "string", 1, 1),
    ]


def test_missing_landing_directory_raises_file_not_found(spark, target):
    with pytest.raises(FileNotFoundError):
        load_landing_zone(spark, target)


def test_reload_table_accepts_custom_file_pattern(spark, tmp_path, target):
    files = {
        "players.csv": f"{PLAYER_HEADER}\n7,10,Ana,,,,,,,",
        "players_1.csv": "other",
    }
    landing_dir = write_files(tmp_path / "landing", files)
    stored_df = reload_table(
        spark, landing_dir, "raw_players", target, pattern="players.csv"
    )
    assert collect_sorted_rows(stored_df, "player_id", "source_file") == [
        (7, f"file:{landing_dir}/players.csv")
    ]
    with pytest.raises(FileNotFoundError):
        reload_table(spark, landing_dir, "raw_players", target, pattern="misspelt.csv")


def test_files_matching_pattern_load_atomically_with_merged_schema(
    spark, tmp_path, target
):
    write_files(tmp_path / "1", {"fees.csv": "id,fee\n1,2\n01,", "notes.csv": "a\nx"})
    write_files(
        tmp_path / "2", {"fees.csv": "fee,paid,fee\n2.0,TRUE,many", "blank.csv": "\n"}
    )
    table_names = ["fees", "notes", "blank", "absent"]
    reload_args = (
        str(tmp_path),
        table_names,
        [f"*/{name}.csv" for name in table_names],
        target,
    )
    assert collect_sorted_rows(reload_named_tables(spark, *reload_args)) == [
        ("absent", "no_files", *[None] * 5),
        ("blank", "no_files", *[None] * 5),
        ("fees", "loaded", "fee", "decimal(18,2)", 3, 1, 1),
        ("fees", "loaded", "id", "bigint", 3, 1, 1),
        ("fees", "loaded", "paid", "boolean", 3, 2, 1),
        ("notes", "loaded", "a", "string", 1, 0, 1),
    ]
    # Add a synthetic malformed record with one extra field.
    write_files(tmp_path / "3", {"notes.csv": "a\ny,z"})
    rerun_df = reload_named_tables(spark, *reload_args)
    assert ("notes", "aborted") in collect_sorted_rows(rerun_df, "table_name", "status")
    assert collect_sorted_rows(Table(spark, f"{target}/notes").read(), "a") == [("x",)]
