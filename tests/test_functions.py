"""Edge case tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col, inline, lit, transform

from statlake.functions import catalog, names, replies
from tests.awkward import CORRUPT_BODIES
from tests.tables import body, parse_body_datasets


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to rows and collects the results."""

    def run(function, rows, schema):
        df = spark.createDataFrame(list(rows), schema)
        return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]

    return run


def test_seasons_roll_over_in_october_or_may(evaluate):
    cases = {
        (date(1999, 9, 30), "two_year"): "1998-99",
        (date(1999, 10, 1), "two_year"): "1999-00",
        (date(2024, 4, 30), "single_year"): "2023",
        (date(2024, 5, 1), "single_year"): "2024",
        (date(999, 12, 1), "two_year"): "0999-00",
        (None, "two_year"): None,
        (date(2024, 5, 1), None): None,
    }
    assert evaluate(catalog.season_of, cases, "day date, format string") == list(
        cases.values()
    )


def test_start_year_is_null_for_invalid_season_labels(evaluate):
    labels = ["1999-00", "2024", "22023", "2024-2025", "2024\n", " 2024", "٢٠٢٤", None]
    years = evaluate(catalog.start_year, zip(labels), "season string")
    assert years == [1999, 2024, None, None, None, None, None, None]


def get_shard_year_ranges(spark, count):
    shards_df = spark.range(1).select(
        inline(catalog.season_shards(lit(count), 1996, 2025))
    )
    return [range(row.first_year, row.last_year + 1) for row in shards_df.collect()]


@pytest.mark.parametrize("count", [-1, 0, 1, 4, 7, 12, 30, 40])
def test_shards_cover_every_season_once(spark, count):
    shards = get_shard_year_ranges(spark, count)
    assert [year for shard in shards for year in shard] == list(range(1996, 2026))
    assert len(shards) <= max(count, 1)
    assert len({len(shard) for shard in shards[:-1]}) <= 1


def test_four_shards_have_eight_seasons_except_the_last(spark):
    shards = get_shard_year_ranges(spark, 4)
    assert [(shard[0], shard[-1]) for shard in shards] == [
        (1996, 2003),
        (2004, 2011),
        (2012, 2019),
        (2020, 2025),
    ]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "bigint",
            {"007": 7, "-3": -3, "+3": None, " 3": None, "3.0": None, "9" * 20: None},
        ),
        ("int", {"2147483647": 2**31 - 1, "2147483648": None, "": None}),
        (
            "double",
            {
                "3": 3.0,
                "-.5": -0.5,
                "1e2": 100.0,
                "1.5d": None,
                "NaN": None,
                "n/a": None,
            },
        ),
        ("boolean", {"true": True, "False": False, "yes": None, "1": None}),
        (
            "date",
            {
                "2025-10-02T20:00": date(2025, 10, 2),
                "2025-02-30": None,
                "2025-1-2": None,
            },
        ),
    ],
)
def test_cast_cell_is_strict_and_returns_null_for_invalid_input(
    evaluate, data_type, cases
):
    converted = evaluate(
        lambda text: replies.cast_cell(text, data_type), zip(cases), "text string"
    )
    assert converted == list(cases.values())


def test_marked_parsing_preserves_cell_type_and_text(spark):
    texts = [
        "12",
        "-",
        ".5",
        "true",
        "'x",
        "",
        'say "1"',
        "\\",
        "é",
        '\\"7',
        "\t1",
        "plain",
    ]
    non_strings = [
        (12, "12", 1),
        (-1.0, "-1.0", 2),
        (False, "false", 4),
        (None, None, 0),
    ]
    non_strings += [
        (2**63 - 1, str(2**63 - 1), replies.WHOLE),
        (2**63, str(2**63), replies.OVERSIZED),
    ]
    response_body = body(
        (["to", "7"], [[*texts, *(value for value, _, _ in non_strings)]])
    )
    dataset = col("datasets")[0]
    headers, cell_texts, cell_kinds = (
        spark.range(1)
        .withColumn("datasets", replies.parse_body(lit(response_body), marked=True))
        .select(
            transform(dataset["headers"], replies.cell_text),
            transform(dataset["rows"][0], replies.cell_text),
            transform(dataset["rows"][0], replies.cell_kind),
        )
        .first()
    )
    assert headers == ["to", "7"]
    assert cell_texts == texts + [text for _, text, _ in non_strings]
    assert cell_kinds == [replies.TEXT] * len(texts) + [
        kind for _, _, kind in non_strings
    ]


def test_parse_body_accepts_same_inputs_as_python_parser(spark):
    # Synthetic bodies: one valid body, every truncation of it, and other corruptions.
    valid = body((["A", "B"], [[1, "x]}"], []]), ([], []))
    texts = [valid[:length] for length in range(len(valid) + 1)] + CORRUPT_BODIES
    texts += [
        valid + "]",
        valid + "}",
        valid.replace("1", "01"),
        valid.replace('"', "'"),
        None,
    ]
    bodies_df = spark.createDataFrame(list(zip(texts)), "body string")
    parsed = bodies_df.withColumn("datasets", replies.parse_body(col("body"))).collect()
    parseable = {row.body for row in parsed if row.datasets is not None}
    assert parseable == {
        text for text in texts if parse_body_datasets(text) is not None
    }


def test_parameter_falls_back_to_nullable_variant_only_when_absent(spark):
    cases = {
        '{"season_nullable": 2024}': "2024",
        '{"season": "a", "season_nullable": "b"}': "a",
        '{"season": null, "season_nullable": "b"}': None,
        '[{"season": "a"}]': None,
        '{"season": "a"} tail': None,
    }
    requests_df = spark.createDataFrame(list(zip(cases)), "params string")
    parsed_df = requests_df.withColumn(
        "parameters", replies.parse_params(col("params"))
    )
    assert (
        dict(parsed_df.select("params", replies.parameter("season")).collect()) == cases
    )


def test_canonical_names(evaluate):
    cases = {
        "GAME_ID": "game_id",
        "game_id_1": "game_id_1",
        "gameId": "game_id_2",
        "TO": "turnovers",
        "RANK": None,
        "Rank": None,
        "FGM_RANK": "fgmrank",
        "Player Name": "playername",
        "season_nullable": "season",
        "SeasonType": "seasontype",
        "Clip ID": "clipid",
        "HOME_TEAM_ID": "home_team_id",
        "USER": "user_field",
        "DATA_COLLECTED_DATE": "data_collected_date",
        "Año": "ao",
        "K": "",
        "%": "_1",
    }
    actual = evaluate(names.canonical_names, [(list(cases),)], "headers array<string>")
    assert actual == [list(cases.values())]


def test_dataset_suffixes_follow_spreadsheet_column_naming(spark):
    cases = {
        0: "a",
        25: "z",
        26: "aa",
        27: "ab",
        52: "ba",
        701: "zz",
        702: "aaa",
        None: None,
    }
    positions_df = spark.createDataFrame(list(zip(cases)), "at int")
    assert (
        dict(positions_df.select("at", names.dataset_suffix(col("at"))).collect())
        == cases
    )
