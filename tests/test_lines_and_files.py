"""Tests for reading raw lines and writing CSV. All lines, valid or malformed, are synthetic."""

import csv
import io
import math
import random

import pytest

from tests.support import MONDAY, assert_same_rows, create_df, collect_rows
from trailgrid.plans.ingest import IngestError, load_lines
from trailgrid.sources.lines import classify_fix_lines, parse_pois, read_lines

EXPECTED_STATUS_BY_LINE = {
    "1,2,3,4,2008-02-04 08:00:00": "ok",
    '"+1", -2 ,.5,"-4.E+3", 2008-02-29 23:59:59 ': "ok",
    "9223372036854775807,-9223372036854775808,0,0,2008-03-09 02:30:00": "ok",
    None: "bad_shape",
    "": "bad_shape",
    "1,2,3,4": "bad_shape",
    "1,2,3,4,2008-02-04 08:00:00,": "bad_shape",
    '1,2,3,4,"2008-02-04 08:00:00': "bad_shape",
    '1,2,3,4,"2008-02-04 08:00:00""': "bad_shape",
    "id,oid,x,y,time": "bad_id",
    "7.5,2,3,4,": "bad_id",
    '1,"",3,4,': "bad_id",
    "9223372036854775808,2,3,4,2008-02-04 08:00:00": "bad_id",
    "١,2,3,4,": "bad_id",
    "1,2,NaN,4,": "bad_position",
    "1,2,3,-Infinity,": "bad_position",
    "1,2,1e999,4,2008-02-04 08:00:00": "bad_position",
    "1,2,1.5d,4,": "bad_position",
    "1,2,0x1p3,4,": "bad_position",
    "1,2,\t3,4,": "bad_position",
    "1,2,3,4,": "no_time",
    "1,2,3,4,2008-02-04": "no_time",
    "1,2,3,4,2008-02-04T08:00:00": "no_time",
    "1,2,3,4,2008-2-4 08:00:00": "no_time",
    "1,2,3,4,2008-02-04 08:00:00.5": "no_time",
    "1,2,3,4,2009-02-29 08:00:00": "no_time",
    "1,2,3,4,2008-02-04 24:00:00": "no_time",
    "1,2,3,4,2008-12-31 23:59:60": "no_time",
    "1,2,3,4,0000-01-01 00:00:00": "no_time",
}


def generate_fuzz_strings(alphabet, count=3000):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(count)]


def fix_lines(spark, lines):
    return create_df(spark, "fix_lines", [(n, 1, line) for n, line in enumerate(lines)])


def test_classify_fix_lines_assigns_first_matching_status(spark):
    classified_df = classify_fix_lines(fix_lines(spark, EXPECTED_STATUS_BY_LINE))
    assert (
        dict(collect_rows(classified_df.select("line", "status")))
        == EXPECTED_STATUS_BY_LINE
    )


def test_poi_tags_round_trip_through_csv_writer(spark):
    tag_values = [*generate_fuzz_strings("a ,\"\\\t#'é北\0"), '","' * 50_000]
    pois = [(n, tags or None, 1.0, 2.0) for n, tags in enumerate(tag_values)]
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer, lineterminator="\n").writerows(pois)
    lines_df = create_df(
        spark, "poi_lines", enumerate(csv_buffer.getvalue().split("\n"))
    )
    assert_same_rows(parse_pois(lines_df), pois)


def test_text_file_load_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b"id,oid,x,y,time\r\n1,2,3,4,2008-02-04 08:00:00\r\njunk\r\n"
    )
    load_lines(
        read_lines(spark, f"{tmp_path}/in.csv"), classify_fix_lines, f"{tmp_path}/out"
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/out/verdict=accepted")
    rejected_df = spark.read.parquet(f"{tmp_path}/out/verdict=rejected")
    assert collect_rows(accepted_df.select("id", "oid", "x", "y", "ts")) == [
        (1, 2, 3.0, 4.0, MONDAY)
    ]
    assert dict(collect_rows(rejected_df.select("line", "status"))) == {
        "id,oid,x,y,time": "bad_id",
        "junk": "bad_shape",
    }


def test_strict_load_raises_on_malformed_line_and_writes_no_output(spark, tmp_path):
    with pytest.raises(IngestError, match="1 of 2 lines .* 'junk'"):
        load_lines(
            fix_lines(spark, ["1,2,3,4,", "junk"]),
            classify_fix_lines,
            f"{tmp_path}/out",
            True,
        )
    assert not list(tmp_path.iterdir())
    valid_df = fix_lines(spark, ["1,2,3,4,"])
    assert (
        load_lines(valid_df, classify_fix_lines, f"{tmp_path}/out", strict=True).count()
        == 1
    )
