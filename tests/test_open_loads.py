"""Tests for loading responses with dynamic schemas, data quality rules and renamed columns."""

import logging

import pytest
from statlake.ingest.open_columns import read_open_columns, store_open_ended_columns
from statlake.ingest.renames import match_renamed_columns
from statlake.ingest.validation import load_validated_replies, read_validated_rows
from statlake.sources.files import compact_table
from statlake.sources.folders import TablePaths
from tests.tables import (
    START,
    list_all_paths,
    to_multiset,
    body,
    endpoint,
    append_responses,
    make_response,
    stopped_before_writing,
    read_stored_table,
)


def test_data_type_is_preserved_per_cell(spark, collection):
    cells = ["3", "-0", "3.0", "1e2", str(2**63), '"007"', '"{}"', "true", "null"]
    cells.append('{"a":1,"a":[2]}')
    rows_json = ",".join(
        [*(f"[{cell}]" for cell in cells), '[-5, false, " z", "surplus"]']
    )
    response_body = (
        '{"datasets":[{"headers":["FG","fg%%","%%"],"rows":[%s]}]}' % rows_json
    )
    folder = collection(api_responses=[make_response(1, "Box", {}, response_body)] * 2)
    assert to_multiset(store_open_ended_columns(spark, folder, folder)) == to_multiset(
        [
            ("Box", 0, "fg", 1, 3, -5, 3, 3, 2.0**63, 1, 0, 2, "{}", 2),
            ("Box", 0, "fg", 2, 0, None, None, 0, None, 0, 1, 0, None, 10),
            ("Box", 0, "", 1, 0, None, None, 0, None, 0, 0, 1, " z", 10),
        ]
    )
    surplus_df = (
        read_stored_table(spark, "open_rows", folder)
        .selectExpr("string(surplus_cells)")
        .dropna()
    )
    assert surplus_df.collect() == [('["surplus"]',)]
    columns = ["FG:double", "fg#2", "%"]
    typed_df = read_open_columns(spark, folder, endpoint_name="Box", columns=columns)
    assert typed_df.filter("row_pos = 10").first()[-3:] == (-5.0, False, " z")


def test_column_types_are_preserved_after_loading_a_very_wide_response(
    spark, collection
):
    folder = collection()
    headers = ["POINTS", "RATING", "JERSEY"]
    append_responses(
        folder,
        make_response(
            1, "Box", {}, body((headers, [[2**62 + 1, 1.5, "07"], [9, 2, None]]))
        ),
    )
    with stopped_before_writing("open_columns"):
        store_open_ended_columns(spark, folder, folder)
    store_open_ended_columns(spark, folder, folder)
    (first_load_path,) = TablePaths(spark, folder)["open_rows"]

    # Synthetic response with thousands of junk columns.
    wide_body = body(([f"J{n}" for n in range(5000)], [[], list(range(5000))]))
    append_responses(folder, make_response(2, "Box", {}, wide_body))
    assert store_open_ended_columns(spark, folder, folder).count() == 5003
    assert TablePaths(spark, folder)["open_rows"][0] == first_load_path
    paths_before_replay = list_all_paths(folder)
    store_open_ended_columns(spark, folder, folder)
    assert list_all_paths(folder) == paths_before_replay

    typed_df = read_open_columns(
        spark, folder, endpoint_name="Box", columns=[*headers, "j_4999"]
    )
    typed_df = typed_df.select(*typed_df.columns[-4:])
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "bigint",
    ]
    assert to_multiset(typed_df.dropna("all")) == to_multiset(
        [(2**62 + 1, 1.5, "07", None), (9, 2.0, None, None), (None, None, None, 4999)]
    )


def test_rows_are_loaded_or_quarantined_once_with_all_rule_violations(
    spark, collection, caplog
):
    rows = [["1", 5], [1, "5"], ["2", -1], [None], ["1", None], ["1", 7, "extra"]]
    folder = collection()
    append_responses(
        folder,
        *[
            make_response(
                0, "Box", {"game_id": "1"}, body((["GAME_ID", "POINTS"], rows))
            )
        ]
        * 2,
    )
    # Synthetic malformed response body.
    append_responses(
        folder,
        make_response(2, "Box", {}, "<html>"),
        make_response(3, "Box", {}, body((["A"], []))),
    )
    with stopped_before_writing("validation_report"), caplog.at_level(
        logging.INFO, "statlake"
    ):
        load_validated_replies(spark, folder, folder)
    assert (
        "Loaded 2 rows and quarantined 4" in caplog.text
        and "1 unreadable" in caplog.text
    )

    compact_table(spark, folder, folder, table="validated_replies")
    report_df = load_validated_replies(spark, folder, folder)
    assert report_df.collect() == [("Apex", "Box", 2, 1, 6, 2, 1, 1, 1, 1, 4, 2, False)]
    valid_df = read_validated_rows(spark, folder, endpoint_name="Box")
    assert to_multiset(
        valid_df.select("row_pos", "game_id", "data_collected_date")
    ) == to_multiset([(0, "1", START), (4, "1", START)])
    quarantined_df = read_validated_rows(
        spark, folder, endpoint_name="Box", quarantined=True
    )
    assert to_multiset(
        quarantined_df.select("row_pos", "cells", "broken_rules")
    ) == to_multiset(
        [
            (1, ["1", "5"], ["repeated_row"]),
            (2, ["2", "-1"], ["wrong_request", "bad_count"]),
            (3, [None], ["wrong_width", "missing_id"]),
            (5, ["1", "7", "extra"], ["wrong_width"]),
        ]
    )


def test_rules_are_configured_per_endpoint(spark, collection):
    response_body = body((["RATING"], [[1.5], [1.5], [400], ["n/a"], [None]]))
    folder = collection()
    append_responses(
        folder,
        make_response(1, "Box", {}, response_body),
        make_response(2, "Log", {}, response_body),
    )
    box_rules = {
        "repeated_row": None,
        "odd_rating": dict(check="range", columns=["rating"], max=300),
    }
    report_df = load_validated_replies(
        spark, folder, rules={"Box": box_rules}, target_per_mille=800
    )
    assert to_multiset(
        report_df.select("endpoint_name", *box_rules, "meets_target")
    ) == to_multiset([("Box", 0, 2, False), ("Log", 1, 0, True)])
    with pytest.raises(ValueError, match="No such check"):
        load_validated_replies(
            spark, folder, rules={"*": {"mistyped": {"check": "rang"}}}
        )
