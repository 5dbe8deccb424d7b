import random
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulsight.sources.csv_ranges import compute_record_ranges
from haulsight.sources.csv_records import (
    _parse_records,
    first_validation_error,
    read_records,
    cast_fields,
)
from haulsight.sources.stage import Stage
from tests.brute_force import parse_csv_records
from tests.builders import write_files
from tests.comparison import assert_rows_equal


@pytest.fixture(
    params=[None, 1, 7, 23],
    ids=lambda size: f"ranges of {size}" if size else "whole files",
)
def read(request, spark, tmp_path, monkeypatch):
    if request.param:
        monkeypatch.setattr("haulsight.sources.csv_ranges.RANGE_BYTES", request.param)

    def stage_and_read(files):
        stage = Stage(spark, write_files(tmp_path / "a stage [50%+]", files))
        return read_records(stage, stage.list_files())

    return stage_and_read


def test_parses_quoting_nulls_and_line_endings(read):
    text = '"a\nheader",x\r\n"a ""b"", c",\\N\r\n'
    text += '"one\r\ntwo\n\nthree, and a line longer than any split",""\n,"\\N"\n 5" pipe ,C:\\new'
    assert_rows_equal(
        read({"_in [box]/é%20+.csv": text}),
        [
            ("_in [box]/é%20+.csv", 1, ['a "b", c', None]),
            (
                "_in [box]/é%20+.csv",
                2,
                ["one\r\ntwo\n\nthree, and a line longer than any split", ""],
            ),
            ("_in [box]/é%20+.csv", 3, [None, "\\N"]),
            ("_in [box]/é%20+.csv", 4, [' 5" pipe ', "C:\\new"]),
        ],
    )


def test_malformed_records_have_null_fields(read):
    # These files are intentionally malformed.
    files = {
        "open": 'h\na,b\nc,"d\ne,f\n',
        "misplaced": 'h\n"a"b,c\nd\n',
        "bytes": b"h\n\xff\nfine\n",
        "empty": "",
    }
    expected = [
        ("open", 1, ["a", "b"]),
        ("open", 2, None),
        ("misplaced", 1, None),
        ("misplaced", 2, ["d"]),
    ]
    assert_rows_equal(
        read(files), [*expected, ("bytes", 1, None), ("bytes", 2, ["fine"])]
    )


def test_random_input_matches_sequential_parser(read):
    rng = random.Random(1)
    tokens = [
        '"',
        '"',
        '""',
        ',"',
        '",',
        ",",
        "\n",
        "\n",
        "\r\n",
        "a",
        "bc",
        "\\N",
        "é",
        " ",
    ]
    files = {
        f"{i}.csv": "".join(rng.choices(tokens, k=rng.randint(0, 120)))
        for i in range(30)
    }
    expected = [
        (name, record_number, fields)
        for name, text in files.items()
        for record_number, fields in enumerate(parse_csv_records(text), 1)
    ]
    assert_rows_equal(read(files), expected)


@settings(deadline=None, database=None, max_examples=500)
@given(st.integers(1, 3), st.data())
def test_well_formed_records_match_sequential_parser(num_fields, data):
    field = st.sampled_from(
        [
            "",
            "\\N",
            '""',
            '"\\N"',
            '"a,\r\n""b"""',
            '5"',
            " é\0",
            "\ufeffa",
            '"\r"',
            "NA",
        ]
    )
    record = st.lists(field, min_size=num_fields, max_size=num_fields).map(",".join)
    terminated_record = st.tuples(record, st.sampled_from(["\n", "\r\n"])).map("".join)
    text = "".join(data.draw(st.lists(terminated_record, max_size=4))) + data.draw(
        record | st.just("")
    )
    assert _parse_records(text.encode()).to_pylist() == parse_csv_records(
        text, headers=0
    )


def test_unterminated_quote_does_not_create_oversized_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("haulsight.sources.csv_ranges.RANGE_BYTES", 100)
    stage = Stage(
        spark,
        write_files(tmp_path, {"a.csv": "a,b\n" * 500 + '"open\n' + "a,b\n" * 500}),
    )
    files = stage.list_files()
    assert (
        max(row.size_bytes for row in compute_record_ranges(stage, files).collect())
        < 200
    )
    assert_rows_equal(
        read_records(stage, files).where("record_number >= 499"),
        [("a.csv", 499, ["a", "b"]), ("a.csv", 500, None)],
    )


def test_long_quoted_field_is_read_intact(spark, tmp_path):
    note = 'say "hi",\n' * 50_000
    stage = Stage(
        spark,
        write_files(tmp_path, {"a.csv": 'h\n1,"' + note.replace('"', '""') + '"'}),
    )
    assert_rows_equal(
        read_records(stage, stage.list_files()), [("a.csv", 1, ["1", note])]
    )


@pytest.mark.parametrize(
    "sql_type, good, bad",
    [
        (
            "int",
            {"+7": 7, "-2147483648": -(2**31), None: None},
            ["", " 7", "7\n", "7.0", "1e3", "2147483648", "٧"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "12k"]),
        (
            "decimal(10,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                ".5": Decimal("0.5"),
                "99999999.994": Decimal("99999999.99"),
            },
            ["99999999.995", "1e2", "n/a", "1,5", "."],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "2024-02-29 10:00", "0000-01-01"],
        ),
        ("varchar(2)", {"🚚🚚": "🚚🚚", "": ""}, ["abc", "ab "]),
    ],
)
def test_validates_and_casts_values_by_column_type(spark, sql_type, good, bad):
    column_types = {"value": sql_type}
    records_df = spark.createDataFrame(
        [([text],) for text in [*good, *bad]], "fields array<string>"
    )
    valid_df = records_df.where(first_validation_error(column_types).isNull()).select(
        "fields", *cast_fields(column_types)
    )
    assert_rows_equal(valid_df, [([text], value) for text, value in good.items()])
