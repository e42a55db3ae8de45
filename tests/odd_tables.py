"""Small input tables with nulls, duplicates, ties, name collisions, orphans and boundary values.

All data is synthetic, including the malformed CSV lines.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import make_landing_lines
from touchline.sources.raw import RAW_COLUMNS

ONE_MICROSECOND = timedelta(microseconds=1)
NINETY_DAYS = timedelta(days=90)
LOAD_TIMESTAMPS = [
    datetime(2023, 3, 26, 2, 30),
    datetime(2024, 1, 1) - ONE_MICROSECOND,
    datetime(2024, 1, 1),
    datetime(2024, 1, 1) + NINETY_DAYS,
    datetime(2025, 1, 1),
    datetime(2026, 1, 1),
    datetime(2026, 7, 1, 12) - ONE_MICROSECOND,
]
DAYS = [
    *[
        date(2023, 5, 31) + timedelta(days)
        for days in (-365, -1, 0, 1, 27, 28, 364, 365, 366)
    ],
    *[
        date(1989, 12, 31),
        date(2016, 6, 30),
        date(2025, 7, 1),
        date(2026, 6, 30),
        date(2031, 1, 1),
    ],
    None,
]
AMOUNTS = [
    None,
    *map(Decimal, ["0.00", "0.01", "50000.00", "75000.50", "9999999999.99"]),
]
NAMES = [
    None,
    "",
    "  ",
    " Ana ",
    "ANA",
    "Ana",
    "Zoë",
    "Zoë",
    'O"Neil, Jr',
    "𠀘 ～",
    "a\tb",
]
BALANCES = [
    "+€2.05m",
    "€-450k",
    "+-0",
    "-",
    "€1bn",
    "€1.234m",
    "€5K",
    "€7\n",
    "€999999.99bn",
    None,
]

# Player 1 is a placeholder ID. Player 99, club 77 and competition `l1` have no master record.
PLAYERS = [1, 1, 1, 1, 2, 3, 4, 5, -10, 99]
CLUBS = [10, 10, 20, 20, 30, 0, 77, None]
COMPETITIONS = ["L1", "L1", "L2", "C1", "C2", "X", "l1", "L1 ", "", None]

APPEARANCE_HEADER = ",".join(RAW_COLUMNS["raw_appearances"])
PLAYER_HEADER = ",".join(RAW_COLUMNS["raw_players"])
VALUATION_HEADER = ",".join(RAW_COLUMNS["raw_player_valuations"])
FILES = {
    "appearances_1.csv": [
        "",
        APPEARANCE_HEADER,
        'a1,5000000001,99,10,L1,"Lee, ""Ace""",2024-02-29,0,0,1,"",90',
        "",
        'a2,5000000002,2,NULL,C1, 6" tall ,null,"NULL",0,-1,0,45',
        'a2,5000000002,2,77,C1,"""",2024-03-01,0,0,2,0,045',
        ",5000000003,3,10,L1,Zoë\\,2024-03-01,0,0,0,0,9",
        ",5000000003,3,10,L1,Zoë\\,2024-03-01,0,0,0,0,9",
    ],
    "appearances_10.csv": [
        f"note,{APPEARANCE_HEADER},goals",
        "x\ry,a1,5000000004,3,20,L2,Null,2024-01-01,0,0,3,0,90,many\r",
    ],
    "appearances_2.csv": [
        APPEARANCE_HEADER,
        "a1,5000000005,4,20,L2,,2024-01-01,0,0,1,0,80",
    ],
    "appearances_3.csv": [APPEARANCE_HEADER, APPEARANCE_HEADER],
    "appearances_4.csv": ["appearance_id,goals", "a9,x"],
    "clubs_1.csv": [
        ",".join(RAW_COLUMNS["raw_clubs"]),
        "77,L1,New,€1m,1,2.5,,,,,,+-0,,2025,",
    ],
    "competitions_1.csv": [
        ",".join(RAW_COLUMNS["raw_competitions"]),
        "l1,,,Cup,cup,,,,tRuE,",
    ],
    "competitions_2.csv": [
        ",".join(RAW_COLUMNS["raw_competitions"]),
        "l2,,,Cup,cup,,,,yes,",
    ],
    "games_1.csv": ["", ""],
    "games_2.csv": [",".join(RAW_COLUMNS["raw_games"])],
    "players_1.csv": [
        PLAYER_HEADER,
        "99,10,A,,,,,,,",
        "2,,,,,,,,,",
        ",,Nobody,,,,,,,",
        "99,20,B,,,,,,,",
    ],
    "players_2.csv": [PLAYER_HEADER, "3,10,C,,,,,180.0,,"],
    "player_valuations_1.csv": [
        VALUATION_HEADER,
        "1,10,2024-01-01,-0.5",
        "1,10,2024-01-01,-0.5",
    ],
    "player_valuations_2.csv": [
        '"date","market_value_in_eur","player_id","current_club_id"',
        '"","9999999999999999.99","-9223372036854775808",',
    ],
    "player_valuations_3.csv": [
        VALUATION_HEADER,
        "9223372036854775808,1,2024-01-01,1",
        "+1, 1,2023-02-29,1.234",
        "1,1,2024-1-01,12345678901234567",
        "1,١,2024-01-01,1.",
        '1,1,2024-01-01,"1',
        '1,"1"x,2024-01-01,1',
        "1,1,2024-01-01,1,",
        " ",
    ],
    "odd name+%20[x]_1.csv": [
        'a,A,,a,source_file,b.`c`,"d,""e""",NULL',
        "1,1.5,2024-01-01,2024-01-01 23:59:59,FALSE,,12345678901234567,2024-01-01 24:00:00",
        "2,2,2024-02-29,2024-03-31 02:30:00,true,null,0.1,2024-01-01 00:00:00",
    ],
    "odd name+%20[x]_2.csv": ["a", "1,2"],
    "one_column.csv": ["a", " ", '""', "NULL", "a"],
    "players_4.csv": ["\ufeff" + PLAYER_HEADER, "4,,,,,,,,,"],
    "players_3.txt": ["A note, not a delivery"],
    "players_x.csv": [PLAYER_HEADER],
}


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    choose = Random(seed).choice

    def make_row(**choices) -> dict:
        load_ts = choose(LOAD_TIMESTAMPS)
        lineage = {
            "loaded_timestamp": load_ts,
            "source_file": f"{load_ts.year}/{choose('ab')}.csv",
        }
        return {name: choose(values) for name, values in choices.items()} | lineage

    game_ids = [5_000_000_000 + i for i in range(40)]
    scores = [0, 0, 1, 2, 3, None]
    appearance_versions = {}
    for _ in range(500):
        appearance = make_row(
            appearance_id=[None, "", "A1", "𠀘", "～", *[f"a{i}" for i in range(40)]],
            game_id=[*game_ids, 7, None],
            player_id=[*PLAYERS, None],
            player_club_id=CLUBS,
            competition_id=COMPETITIONS,
            player_name=NAMES,
            date=DAYS,
            yellow_cards=[0, 0, 1, None],
            red_cards=[0, None],
            goals=[1, 1, 1, 2, 3, 0, -1, None],
            assists=[0, 0, 1, -1, None],
            minutes_played=[90, 90, 31, 120, 900, 0, -1, None],
        )
        key = [
            appearance[name]
            for name in ("appearance_id", "player_id", "loaded_timestamp")
        ]
        appearance_versions[tuple(key)] = [appearance] * choose([1, 1, 1, 2, 5])

    transfers = [
        make_row(
            player_id=PLAYERS,
            from_club_id=CLUBS,
            to_club_id=CLUBS,
            transfer_date=DAYS,
            transfer_season=["23/24", "summer 2023", None],
            transfer_fee=AMOUNTS,
            market_value_in_eur=AMOUNTS,
        )
        for _ in range(250)
    ]
    valuations = [
        make_row(
            player_id=PLAYERS,
            current_club_id=CLUBS,
            date=DAYS,
            market_value_in_eur=AMOUNTS,
        )
        for _ in range(200)
    ]
    return {
        "raw_appearances": [
            row for copies in appearance_versions.values() for row in copies
        ],
        "raw_games": [
            make_row(
                game_id=[game_id],
                competition_id=COMPETITIONS,
                home_club_id=CLUBS,
                away_club_id=CLUBS,
                season=[2021, 2023, 2023, 2025, None],
                date=DAYS,
                home_club_goals=scores,
                away_club_goals=scores,
            )
            for game_id in game_ids
        ],
        "raw_players": [
            make_row(
                player_id=[player_id],
                current_club_id=CLUBS,
                name=NAMES,
                country_of_citizenship=["North", "north", "South", None],
                position=[
                    "Attack",
                    "Attack",
                    "Attack",
                    "Defender",
                    "attack",
                    "Missing",
                    None,
                ],
                sub_position=["Wing"],
                foot=["left", "right", "Left", " ", None],
                height_in_cm=[None],
                date_of_birth=[
                    date(2000, 12, 31),
                    date(1999, 1, 1),
                    date(1900, 1, 1),
                    None,
                ],
                last_season=[2025, None],
            )
            for player_id in (-10, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10)
        ],
        "raw_transfers": transfers + transfers[:20],
        "raw_player_valuations": valuations + valuations[:20],
        "raw_clubs": [
            make_row(
                club_id=[10 * i],
                name=NAMES,
                net_transfer_record=[balance],
                coach_name=NAMES,
            )
            for i, balance in enumerate(BALANCES)
        ],
        "raw_competitions": [
            make_row(
                competition_id=[competition_id], name=[name], type=[competition_type]
            )
            for competition_id, name, competition_type in [
                ("L1", "League", "league"),
                ("L2", "league", "league"),
                ("C1", "Cup", "cup"),
                ("C2", "Cup", "League"),
                ("X", None, None),
            ]
        ],
        "landing_lines": make_landing_lines(FILES),
        "player_master_loads": [
            row
            for load_ts in LOAD_TIMESTAMPS
            for player_id in (-10, 1, 2, 3, 4, 5, 6)
            for player in [
                make_row(
                    player_id=[player_id], name=["Ana"] * 6 + ["ana", "Ana ", None]
                )
            ]
            for row in [player | {"loaded_timestamp": load_ts}]
            * choose([0, 1, 1, 1, 1, 2])
        ],
    }


def earlier_snapshot_rows(*incremental_tables: str) -> dict[str, list[dict]]:
    """Return an earlier snapshot with fewer files and fewer loads of `incremental_tables`."""
    tables = generate_edge_case_rows()
    for name in incremental_tables:
        tables[name] = [
            row for row in tables[name] if row["loaded_timestamp"] <= LOAD_TIMESTAMPS[2]
        ]
    tables["landing_lines"] = [
        row for row in tables["landing_lines"] if "_1" in row["file_name"]
    ]
    return tables
