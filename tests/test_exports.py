"""Tests for parsing uploaded CSV files. All files are synthetic, and any errors are deliberate."""

import csv
from itertools import product

from pyspark.sql import functions as F

from staywise.functions.text import split_csv_line
from staywise.sources import exports
from staywise.sources.storage import create_small_df
from tests.support import collect_sorted_rows, session_setting

HEADER = "Churn,customerID,SeniorCitizen,tenure,MonthlyCharges,TotalCharges"


def parse_files(spark, *csv_texts):
    files_df = create_small_df(
        spark, enumerate(csv_texts), "file_id bigint, csv_text string"
    )
    return exports.parse_lines(files_df)


def reference_parse_line(line):
    """Return the fields, or None if no mix of quoted and unquoted fields reproduces the line."""
    fields = next(csv.reader([line]))
    quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
    variants = [[q] if '"' in f or "," in f else [f, q] for f, q in zip(fields, quoted)]
    return fields if line in map(",".join, product(*variants)) else None


def test_split_csv_line_matches_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    df = create_small_df(spark, zip(lines), "line string")
    actual = dict(df.select("line", split_csv_line(F.col("line"))).collect())
    assert actual == {line: reference_parse_line(line) for line in lines}


def test_each_line_is_loaded_or_rejected_with_its_first_error(spark):
    body = [
        'No,"a,""1""",0,5, 2.5 ,""',
        "",
        'No,"b,0,5,2.5,9',
        "No,c,0,5,2.5",
        "No,d,0,+5,2.5,9",
        "No,e,2147483648,5,2.5,9",
    ]
    lines_df = parse_files(
        spark,
        "\ufeff" + "\r\n".join([HEADER, *body]),
        f"{HEADER},TENURE\nx",
        "\n",
        None,
        HEADER,
    ).cache()
    accepted_df = exports.get_accepted_rows(lines_df)
    assert collect_sorted_rows(
        accepted_df.select("line_no", "customerid", "monthlycharges", "totalcharges")
    ) == [(2, 'a,"1"', 2.5, None)]
    assert collect_sorted_rows(exports.rejected_lines(lines_df)) == [
        (0, 4, "bad_quotes", body[2]),
        (0, 5, "field_count", body[3]),
        (0, 6, "bad_value", body[4]),
        (0, 7, "bad_value", body[5]),
        (1, 1, "bad_header", f"{HEADER},TENURE"),
        (1, 2, "bad_header", "x"),
        (2, 0, "empty_file", None),
        (3, 0, "empty_file", None),
    ]
    assert collect_sorted_rows(exports.summarise_file_status(lines_df)) == [
        (0, "loaded", 1, 4),
        (1, "bad_header", 0, 1),
        (2, "empty_file", 0, 0),
        (3, "empty_file", 0, 0),
        (4, "loaded", 0, 0),
    ]


def test_large_file_is_parsed_across_partitions_and_preserves_line_numbers(spark):
    line_numbers = range(2, 10_000)
    csv_text = "\n".join(
        [HEADER, *(f"No,k,0,{line_no},1,1" for line_no in line_numbers)]
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        accepted_df = exports.get_accepted_rows(parse_files(spark, csv_text))
        rows = accepted_df.select("line_no", "tenure", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (line_no, line_no) for line_no in line_numbers
    ]
    assert len({row[2] for row in rows}) > 4
