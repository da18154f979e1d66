"""Generate small, random edge-case tables that satisfy only the tables' data contracts.

All data is synthetic, including the deliberately corrupted response bodies and log lines. Values
are sampled from short lists to produce key collisions, ties and exact boundary values.
"""

import json
import random
from datetime import date, datetime, timedelta
from itertools import product

from tests.tables import LEAGUES, body, endpoint

LEAGUE_NAMES = ["Apex"] * 4 + ["Sol-2", "Sol-2", "Unlisted"]
GAME_IDS = [f"03224000000{n:02d}" for n in range(24)]
GAME_IDS += ["322400000001", "0322400000001 ", "É1", "", None]
PLAYER_IDS = [1, 2, 3, 4, 5, 90001, 7300000001, 10, 0, -4, None]
TEAM_IDS = [1, 2, 3, 7300000001, None]
SEASONS = ["2025-26"] * 3 + ["2024-25"] * 2
SEASONS += ["2025", "2024", "2020-21", "1995-96", "22023", "", None]
SEASON_TYPES = [
    "Regular Season",
    "Playoffs",
    "Pre Season",
    "Preseason",
    "IST",
    "playoffs",
    None,
]
DATES = [
    date(2025, m, d) for m, d in [(4, 30), (5, 1), (9, 28), (9, 29), (9, 30), (10, 1)]
] + [None]
TIMESTAMPS = [
    datetime(2026, 1, 1),
    datetime(2026, 1, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 9, 2, 30),
    None,
]
COUNTS = [0, 1, 2, 3, None]
NAMES = ["Ada Vor", "  Ada  van Vor ", "ÅRD", "", "   ", "x" * 200, "é" * 201, None]
WORKERS = ["w1.invalid"] * 4 + ["w2.invalid", "W1.invalid", None]
ERRORS = [
    "",
    "read timed out",
    "400 Bad Request",
    "stalled for 14003 ms",
    "'NoneType' object has no attribute 'x'",
    "session KEYS rotated",
    "invalid chunk",
    "trace:\n" + "é" * 600 + "\nMissing required field",
]
CORRUPT_BODIES = [
    "",
    "<html>later</html>",
    "null",
    "[]",
    "{}",
    '{"datasets":[]}',
    '{"datasets":[]} tail',
    '{"datasets":[]},{"datasets":[]}',
    '{"datasets":null}',
    '{"datasets":[null]}',
    '{"datasets":[{"headers":["A"]}]}',
    '{"datasets":[{"headers":["A"],"rows":[[1],2]}]}',
    '{"datasets":[{"headers":["A"],"rows":[[1],null]}]}',
    '{"datasets":[{"headers":["A", 1],"rows":[[1]]}]}',
    '{"datasets":[{"headers":[null],"rows":[[1]]}]}',
    '{"datasets":[{"headers":["A"],"rows":[[1]]},{"headers":["A"],"rows":[[1',
    '{"datasets":[{"headers":["A"],"rows":[[1]]}]',
    ' { "datasets" : [ { "rows" : [ [ ] ], "headers" : [ ] } ], "note" : 1 } ',
]
CORRUPT_PARAMS = [
    None,
    "",
    "[]",
    "7",
    "{}",
    '{"game_id":',
    '{"game_id":"0322400000001"} x',
]
EDGE_CASE_CELLS = [
    None,
    "n/a",
    "",
    "07",
    "12",
    "-3",
    " 5",
    2.5,
    3.0,
    True,
    "true",
    "'quoted",
    'say "1"',
    2**70,
]
EDGE_CASE_HEADERS = [
    "RANK",
    "TO",
    "from",
    "Año",
    "%",
    "FG",
    "FG%",
    "fg_1",
    "Clip ID",
    "SEASON_ID",
    "gameId",
]
EDGE_CASE_HEADERS += [
    "TeamID_nullable",
    "Season_Type",
    "DATA_COLLECTED_DATE",
    "game_id_1",
    "pts.paint",
    "K",
]

LISTING_DATES = [
    "2025-09-28",
    "2025-09-29T00:00:00",
    "2025-10-01",
    "2025-10-02",
    "2025-11-05",
    "2025-02-30",
]
CELL_VALUES_BY_HEADER = {
    "gameid": [*GAME_IDS, "0322500000077", "0322500000078", "0322500000079"],
    "id": PLAYER_IDS,
    "personid": PLAYER_IDS,
    "playerid": PLAYER_IDS,
    "teamid": [*TEAM_IDS, 44],
    "gamedate": LISTING_DATES,
    "season": SEASONS,
    "playername": NAMES,
    "groupvalue": [
        "Overall",
        "1st Half",
        "4th Quarter",
        "Won by 3",
        "Tied",
        "Home",
        "overall",
        None,
    ],
    "starter": [True, False],
    "minutesplayed": [1.5, 20],
}
GAME_LISTING_HEADERS = [
    "SEASON_ID",
    "GAME_DATE",
    "HOME_TEAM_ID",
    "AWAY_TEAM_ID",
    "HOME_POINTS",
    "AWAY_POINTS",
]
SPLITS_HEADERS = ["GROUP_VALUE", "GAMES_PLAYED", "MINUTES_PLAYED", "POINTS"]

# Maps each endpoint to its request parameters and the column headers of its responses.
ENDPOINT_SPECS = {
    "TeamListing": (
        [],
        ["id", "TEAM_ID", "full_name", "abbreviation", "city", "year_founded"],
    ),
    "PlayerListing": (
        ["season"],
        ["ID", "personId", "PLAYER_NAME", "TEAM_ID", "WEIGHT", "TO_YEAR"],
    ),
    "GameListing": (["season", "season_type"], ["GAME_ID", *GAME_LISTING_HEADERS]),
    "GameCalendar": (["season"], ["id", *GAME_LISTING_HEADERS]),
    "GameBoxBasicV3": (
        ["game_id"],
        ["TEAM_ID", "playerId", "Time Played", "POINTS", "turnovers"],
    ),
    "GameBoxAdvancedV3": (
        ["game_id"],
        ["Game_ID", "TEAM_ID", "JERSEY", "RATING", "PACE", "Starter"],
    ),
    "PlayerSplitsDashboard": (
        ["player_id", "season"],
        ["PLAYER_ID", "SEASON", *SPLITS_HEADERS],
    ),
    "PlayerClutchDashboard": (["player_id", "season"], SPLITS_HEADERS),
    "RetiredFeed": (["team_id", "vs_player_id"], ["LeagueID", "W/L%"]),
}
PARAMETER_VALUES = {
    "game_id": [*GAME_IDS, 322400000001],
    "player_id": [*PLAYER_IDS, "1", "2", "002", "abc", 1.5],
    "vs_player_id": [1, "all"],
    "team_id": TEAM_IDS,
    "season": SEASONS,
    "season_type": SEASON_TYPES,
}


def _build_param_sources(**sources: str | None) -> list[dict]:
    return [
        dict(param_name=name, param_source=source) for name, source in sources.items()
    ]


def _build_catalog() -> list[dict]:
    game_sources = _build_param_sources(
        game_id="from_mastergames", season="current_season", step="1", gone=None
    )
    date_sources = _build_param_sources(
        Date_From="dynamic_date_range",
        To="dynamic_date_range",
        day="dynamic_date_range",
    )
    expected_datasets = [
        dict(dataset_name="ByHalf", headers=SPLITS_HEADERS),
        dict(dataset_name="Extra", headers=SPLITS_HEADERS),
        dict(dataset_name="Overall", headers=[*SPLITS_HEADERS, "POINTS_RANK"]),
    ]
    rows = [
        endpoint("TeamListing", master="team_id", dependencies=[]),
        endpoint(
            "PlayerListing", "season", master="player_id", dependencies=["TeamListing"]
        ),
        endpoint(
            "GameListing", "season_nullable", "season_type_nullable", master="game_id"
        ),
        endpoint(
            "GameCalendar",
            "season",
            None,
            "season_nullable",
            master="game_id",
            priority=None,
        ),
        endpoint(
            "GamePlaysV3", "game_id", shard_count=40, dependencies=["GameListing", None]
        ),
        endpoint(
            "GameBoxBasicV3", "game_id", shard_count=4, param_sources=game_sources
        ),
        endpoint(
            "GameBoxAdvancedV3", "game_id", shard_count=0, dependencies=["GamePlaysV3"]
        ),
        endpoint(
            "GameBoxWorkloadV3", "game_id", shard_count=7, dependencies=["Nowhere"]
        ),
        endpoint("GamePlays", "game_id", priority="None", latest_version=None),
        endpoint(
            "PlayerSplitsDashboard",
            "player_id",
            "season",
            expected_data=expected_datasets,
        ),
        endpoint(
            "PlayerClutchDashboard",
            "player_id",
            "season",
            priority="medium",
            policy="replacing",
        ),
        endpoint(
            "PlayerCareer",
            "player_id",
            param_sources=[
                *date_sources,
                *_build_param_sources(p="from_masterplayers"),
            ],
        ),
        endpoint(
            "PlayerShotMotion",
            "player_id",
            "team_id",
            combination_type="player_team_season",
            policy="replacing",
        ),
        endpoint(
            "TeamSquad",
            "team_id",
            "season",
            dependencies=["GameBoxWorkloadV3", "PlayerListing"],
        ),
        endpoint(
            "TeamProfile",
            "team_id",
            priority="High",
            param_sources=_build_param_sources(t="from_masterteams"),
        ),
        endpoint(
            "SeasonDuels", "season", policy="replacing", dependencies=["SeasonLadder"]
        ),
        endpoint(
            "SeasonLadder",
            "league_id",
            "season",
            "season_type",
            dependencies=["SeasonDuels"],
        ),
        endpoint(
            "Almanac",
            required_params=None,
            priority="low",
            policy="replacing",
            dependencies=["SeasonDuels"],
        ),
        endpoint("DailyScores", "date_from", priority="unknown"),
        endpoint("Coaches", "season", master="coach_id"),
    ]
    return [{**row, "catalog_pos": position} for position, row in enumerate(rows)]


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def spoiled(
        self, text: str, corrupt_values: list, probability: float
    ) -> str | None:
        return self.pick(corrupt_values) if self.sometimes(probability) else text

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        self.random.shuffle(rows)
        return rows

    def table(self, size: int, **columns: list) -> list[dict]:
        return [
            {name: self.pick(values) for name, values in columns.items()}
            for _ in range(size)
        ]

    def stats(self, size: int, **columns: list) -> list[dict]:
        return self.with_copies(self.table(size, league_name=LEAGUE_NAMES, **columns))

    def layout(self, base_headers: list[str]) -> list[str]:
        sampled_headers = [header for header in base_headers if self.sometimes(0.8)]
        return sampled_headers + self.random.choices(
            EDGE_CASE_HEADERS, k=self.pick([0, 1, 5])
        )

    def dataset(self, headers: list[str], params: dict) -> tuple[list, list]:
        def generate_cell(header: str):
            if self.sometimes(0.06):
                return self.pick(EDGE_CASE_CELLS)
            normalized_header = header.lower().replace("_", "")
            return params.get(
                header.lower(),
                self.pick(CELL_VALUES_BY_HEADER.get(normalized_header, COUNTS)),
            )

        rows = [
            [generate_cell(header) for header in headers]
            for _ in range(self.pick([0, 1, 2, 2, 3, 4]))
        ]
        return headers, [row[:-1] if self.sometimes(0.05) else row for row in rows]

    def responses(self, size: int) -> list[dict]:
        header_variants = {
            name: [base_headers, self.layout(base_headers), self.layout(base_headers)]
            for name, (_, base_headers) in ENDPOINT_SPECS.items()
        }
        header_variants["PlayerSplitsDashboard"].append(
            [*SPLITS_HEADERS, "POINTS_RANK"]
        )
        base_timestamps = [
            datetime(2026, 2, 13, 23, 58),
            datetime(2026, 2, 22, 23, 55),
            datetime(2026, 3, 8, 1, 58),
        ]
        rows = []
        for response_id in self.random.sample(range(10 * size), size):
            name = self.pick(
                [*ENDPOINT_SPECS, "GameBoxBasicV3", "PlayerSplitsDashboard"]
            )
            param_names = self.random.sample(
                ENDPOINT_SPECS[name][0], len(ENDPOINT_SPECS[name][0])
            )
            params = {
                key
                + self.pick(["", "", "", "_nullable"]): self.pick(PARAMETER_VALUES[key])
                for key in param_names
            }
            dataset_count = self.pick([1, 2, 3, 8] if "Splits" in name else [1, 1, 2])
            payload = body(
                *(
                    self.dataset(self.pick(header_variants[name]), params)
                    for _ in range(dataset_count)
                )
            )
            error = self.pick(ERRORS) if self.sometimes(0.35) else None
            fetched_at = self.pick(base_timestamps) + timedelta(
                seconds=self.pick(
                    [0, 59.5, 60, 90, 90, 90, 90, 120, 120, 420, 721, 1800]
                )
            )
            rows.append(
                {
                    "response_id": response_id,
                    "request_id": self.random.randrange(size),
                    "attempt": self.pick([1, 1, 1, 2, 3]),
                    "endpoint_name": name,
                    "league_name": self.pick(LEAGUE_NAMES),
                    "params": self.spoiled(json.dumps(params), CORRUPT_PARAMS, 0.08),
                    "worker_ip": self.pick(WORKERS),
                    "collection_run_id": f"run-{response_id % 3}",
                    "fetched_at": fetched_at,
                    "landed_at": fetched_at
                    + timedelta(seconds=self.pick([1, 3600, 3601])),
                    "elapsed_ms": self.pick([None, 0, 5, self.random.randrange(9000)]),
                    "error_message": error,
                    "body": self.spoiled(payload, [None, *CORRUPT_BODIES], 0.2),
                }
            )
        return self.with_copies(rows)

    def log_line(self, log_name: str) -> str:
        timestamps = [
            "2026-02-26 23:00:00",
            "2026-02-27 23:59:59",
            "2026-02-28 00:00:00",
            "2026-02-28 00:00:01",
        ]
        timestamp = self.pick(
            [*timestamps, *timestamps, "2026-03-08 02:30:00", "2026-02-30 00:00:00"]
        )
        name = self.pick(["A", "A", "B"])
        job_id = self.random.randrange(12)
        if self.sometimes(0.1):
            return self.pick(
                ["", "[2026-02-", "note: Starting ", "disk 9/10 FAILED ", "Completed x"]
            )
        if log_name == "runner.log":
            outcomes = [
                f"Completed {name}",
                f"FAILED {name} (exit code -9)",
                f"Starting {name} now",
            ]
            return f"[{timestamp}] [1/{job_id}] " + self.pick(
                [f"Starting {name}"] * 2 + outcomes
            )
        outcomes = [
            "completed successfully.",
            "failed with exit code -9",
            "timed out",
            "paused",
        ]
        outcomes += ["error: " + "é" * 510, "error: ", "failed with exit code x"]
        message = self.pick(
            [
                f"Claimed job #{job_id}: {name}",
                f"Job #{job_id} ({name}) {self.pick(outcomes)}",
            ]
        )
        return f"{timestamp},000 - INFO - {message}"

    def worker_logs(self) -> list[dict]:
        log_files = [
            ("w1.invalid", "runner.log"),
            ("w1.invalid", "worker.log"),
            ("w2.invalid", "runner.log"),
        ]
        log_files += [("w2.invalid", "worker.log"), ("w3.invalid", "worker.log")]
        lines = [
            dict(
                worker_ip=worker,
                log_name=name,
                line_no=line_no,
                log_line=self.log_line(name),
            )
            for worker, name in log_files
            for line_no in self.random.sample(range(1, 60_000), 70)
        ]
        return self.with_copies(lines)

    def failures(self) -> list[dict]:
        game_endpoints = ("gameboxbasicv3", "gameboxworkloadv3", "gameplays")
        id_specs = {
            game_endpoints: (["game_id", "gameid"], GAME_IDS[:-1]),
            ("playercareer",): (
                ["player_id", "playerid", "team_id"],
                ["1", "3", "03", "90001"],
            ),
            ("teamprofile",): (["team_id", "teamid", "other"], ["1", "2"]),
            ("playersplitsdashboard",): (
                ["player_season_combinations"],
                ["1_2025-26", "2_2024", "0_2025"],
            ),
        }
        keys = [
            dict(endpoint_prefix=f"{league}_{name}", id_column=column, id_value=value)
            for names, (columns, values) in id_specs.items()
            for league, name, column, value in product(
                ["apex", "sol-2"], names, columns, values
            )
            if self.sometimes(0.2)
        ]
        details = self.table(
            len(keys), error_message=[*ERRORS, None], failed_at=TIMESTAMPS
        )
        return [{"id": 3 * n, **key, **details[n]} for n, key in enumerate(keys)]

    def queue(self) -> list[dict]:
        extra_args = [
            "",
            " ",
            None,
            "--since-season",
            "--until-season\t2003-04",
            "--test-mode --max-items 5",
        ]
        extra_args += ["--since-season 1996-97 --until-season 2003-04"] * 3
        boundary_timestamps = [
            datetime(2026, 2, 28) + timedelta(seconds=n) for n in (-1, 0, 180, 540)
        ]
        jobs = self.table(
            80,
            endpoint_name=[
                "GameBoxBasicV3",
                "GameBoxAdvancedV3",
                "gameboxbasicv3",
                "Gone",
            ],
            status=["running"] * 4
            + ["pending", "completed", "completed", "failed", "Running"],
            worker_ip=WORKERS,
            extra_args=extra_args,
            started_at=boundary_timestamps + TIMESTAMPS,
            completed_at=boundary_timestamps + TIMESTAMPS,
            error_message=[*ERRORS, None],
            created_at=boundary_timestamps + TIMESTAMPS,
        )
        return [{"id": job_id, **job} for job_id, job in enumerate(jobs)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all twelve tables as lists of rows, keyed by table name."""
    generator = _TableGenerator(seed)
    audit_cols = dict(
        data_source=["old", None], created_at=TIMESTAMPS, updated_at=TIMESTAMPS
    )
    keyed_endpoints = [
        "PlayerSplitsDashboard",
        "PlayerClutchDashboard",
        "PlayerCareer",
        "PlayerShotMotion",
    ]
    keyed_endpoints += [
        "TeamSquad",
        "TeamSeasonLogs",
        "TeamProfile",
        "SeasonDuels",
        "SeasonLadder",
    ]
    return {
        "leagues": [
            *LEAGUES,
            {**LEAGUES[0], "league_name": "Dormant", "league_id": "99"},
        ],
        "endpoints": _build_catalog(),
        "master_teams": generator.stats(
            10, team_id=TEAM_IDS, full_name=NAMES, last_updated=TIMESTAMPS, **audit_cols
        ),
        "master_games": generator.stats(
            70,
            game_id=GAME_IDS,
            season=SEASONS,
            season_id=["22023", "42024", "22025", None],
            season_type=SEASON_TYPES,
            game_date=DATES,
            home_team_id=TEAM_IDS,
            away_team_id=TEAM_IDS,
            home_points=COUNTS,
            away_points=COUNTS,
            **audit_cols,
        ),
        "master_players": generator.stats(
            130,
            player_id=PLAYER_IDS,
            season=SEASONS,
            player_name=NAMES,
            team_id=TEAM_IDS,
            college=["North", "South", None],
            draft_year=["2019", "Undrafted", "20190", "2019\n", None],
            from_year=[2018, 2021, 2025, None],
            to_year=[2019, 2022, 2025, None],
            last_updated=TIMESTAMPS,
            **audit_cols,
        ),
        "game_stats": generator.stats(
            260,
            game_id=[*GAME_IDS, *["0322400000001"] * 14, "unlisted"],
            endpoint_name=[
                "GameBoxBasicV3",
                "GameBoxAdvancedV3",
                "GamePlaysV3",
                "GamePlays",
            ],
            dataset=["a", "a", "a", "b"],
            team_id=TEAM_IDS,
            player_id=[*PLAYER_IDS, 77],
            action_number=COUNTS,
            points=COUNTS,
            rating=[0.0, -0.0, 1.5, None],
            remark=["", "  ", "ok", "OK", "𝄞é", None],
            data_collected_date=TIMESTAMPS,
        ),
        "keyed_stats": generator.stats(
            220,
            endpoint_name=keyed_endpoints,
            dataset=["a", "a", "b"],
            player_id=PLAYER_IDS,
            team_id=TEAM_IDS,
            season=SEASONS,
            season_type=SEASON_TYPES,
            points=COUNTS,
            data_collected_date=TIMESTAMPS,
        ),
        "player_game_logs": generator.stats(
            500,
            player_id=[1, 1, 1, 2, 3, None],
            team_id=TEAM_IDS,
            season=SEASONS,
            game_id=GAME_IDS,
            game_date=DATES,
            minutes_played=[0.0, 0.04, 0.15, 14.95, 15.0, 15.05, 29.85, None],
            points=COUNTS,
            rebounds=COUNTS,
            data_collected_date=TIMESTAMPS,
        ),
        "api_responses": generator.responses(420),
        "failed_api_calls": generator.failures(),
        "job_queue": generator.queue(),
        "worker_logs": generator.worker_logs(),
    }
