"""Test reading CSV files with quoted fields. All are synthetic, many deliberately malformed."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from rarelens.frames import create_local_dataframe
from rarelens.operators import column_types
from rarelens.operators.column_types import infer_types
from rarelens.plans.intake import ingest_csv
from rarelens.sources.csv_records import read_records
from rarelens.sources.csv_tables import read_csv_numbers, read_csv_table


def write_input_folder(tmp_path, **files):
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / f"{name}.csv").write_bytes(text.encode())
    return str(tmp_path / "in")


def test_ingest_parses_quoted_fields_and_merges_schemas(spark, tmp_path):
    folder = write_input_folder(
        tmp_path,
        a='\ufeff"Shop", Count ,Price\r\n"Shop, Inc",1,2\r\n\r\n'
        '"say ""hi""\r\nthere", NA ,3\r\n4,5\r\n',
        b='price,count,Open,shop\n2.5,"7",TRUE,5" disk\n,8,false,#1 \\\n',
    )
    (tmp_path / "in" / "c.csv.gz").write_bytes(gzip.compress(b'shop\n" padded "'))
    for _ in range(2):
        valid_df, files_df, rejects_df = ingest_csv(
            spark, folder, str(tmp_path / "out")
        )
    expected_dtypes = [
        ("shop", "string"),
        ("count", "bigint"),
        ("price", "double"),
        ("open", "boolean"),
    ]
    assert valid_df.dtypes[3:] == expected_dtypes
    assert valid_df.orderBy("row_id").drop("row_id").collect() == [
        ("a.csv", 2, "Shop, Inc", 1, 2.0, None),
        ("a.csv", 4, 'say "hi"\r\nthere', None, 3.0, None),
        ("b.csv", 2, '5" disk', 7, 2.5, True),
        ("b.csv", 3, "#1 \\", 8, None, False),
        ("c.csv.gz", 2, " padded ", None, None, None),
    ]
    assert rejects_df.collect() == [("a.csv", 6, "field_count", 2, None, "4,5")]
    counts = files_df["file_name", "n_lines", "n_loaded"].collect()
    assert sorted(counts) == [("a.csv", 5, 2), ("b.csv", 2, 2), ("c.csv.gz", 1, 1)]


def test_handles_malformed_records_and_edge_case_headers(spark, tmp_path):
    folder = write_input_folder(
        tmp_path,
        a='line_no,,"a.b\n`c`"\n1,"x"y,3\n1,"long\n\n\nnote",3\n4,5,6\n7,"never\nclosed,9\n',
        b="x,X\n1,2\n",
        c='"x"y\n1\n',
        empty="",
    )
    valid_df, files_df, rejects_df = read_csv_table(spark, folder, max_record_lines=3)
    assert valid_df.columns[3:] == ["line_no_", "column_2", "a.b\n`c`"]
    assert valid_df.drop("row_id").collect() == [("a.csv", 8, 4, 5, 6)]
    assert sorted(
        rejects_df["file_name", "line_no", "reason", "line_text"].collect()
    ) == [
        ("a.csv", 3, "bad_quote", '1,"x"y,3'),
        ("a.csv", 4, "unclosed_quote", '1,"long\n\n'),
        ("a.csv", 9, "unclosed_quote", '7,"never\nclosed,9'),
        ("b.csv", 2, "bad_header", "1,2"),
        ("c.csv", 2, "bad_header", "1"),
    ]
    assert files_df.filter("good_header").count() == 1


@pytest.mark.parametrize("split_bytes, batch_rows", [("150", "10000"), ("128m", "3")])
def test_csv_writer_output_round_trips_across_split_and_batch_sizes(
    spark, settings, tmp_path, split_bytes, batch_rows
):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(3)
    buffer = io.StringIO()
    expected = []
    writer = csv.writer(buffer, quoting=csv.QUOTE_NONNUMERIC)
    writer.writerow(["left", "n", "right"])
    fragments = ['"', '"', ",", "\n", "\n", "\r\n", " ", "é", '1,"2",3', "plain\n" * 30]
    for n in range(70):
        samples = (
            rng.choices(fragments, [9] * 9 + [1], k=rng.randint(1, 5)) for _ in range(2)
        )
        left, right = map("".join, samples)
        expected.append((buffer.getvalue().count("\n") + 1, left, n, right))
        writer.writerow([left, n, right])
    valid_df, _, rejects_df = read_csv_table(
        spark, write_input_folder(tmp_path, a=buffer.getvalue())
    )
    assert (
        sorted(valid_df.drop("file_name", "row_id").collect()) == expected
        and rejects_df.isEmpty()
    )


def test_record_boundaries_match_csv_reader_on_random_input(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "62")
    rng = random.Random(5)
    files = {name: "".join(rng.choices('"",a\n\n', k=500)) for name in "ab"} | {
        "c": '"\n' * 99
    }
    expected = []
    for name, text in files.items():
        reader = csv.reader(io.StringIO(text))
        start_lines = [1, *(reader.line_num + 1 for _ in reader)][:-1]
        expected += [(f"{name}.csv", start) for start in start_lines]
    records = read_records(spark, write_input_folder(tmp_path, **files), max_lines=1000)
    assert sorted(records["file_name", "line_no"].collect()) == expected


def test_numeric_columns_are_selected_by_name_alongside_quoted_fields(spark, tmp_path):
    folder = write_input_folder(
        tmp_path,
        a='Shop,X,Class\n"Shop, Inc",1,0\n"two\nlines","2.5",\nkiosk,Inf,x\nShop, Inc,1,0\n',
        b="x,y\n1,2\n",
    )
    valid_df, files_df, rejects_df = read_csv_numbers(spark, folder, ["x", "class"])
    assert valid_df.orderBy("row_id")["line_no", "x", "class"].collect() == [
        (2, 1, 0),
        (3, 2.5, None),
    ]
    assert sorted(rejects_df.drop("line_text").collect()) == [
        ("a.csv", 5, "bad_value", 3, "x"),
        ("a.csv", 6, "field_count", 4, None),
        ("b.csv", 2, "bad_header", 2, None),
    ]
    assert dict(files_df["file_name", "absent"].collect()) == {
        "a.csv": [],
        "b.csv": ["class"],
    }


def test_empty_folder_gives_empty_tables(spark, tmp_path):
    assert all(
        table.isEmpty() for table in read_csv_table(spark, write_input_folder(tmp_path))
    )


def test_infers_narrowest_type_that_fits_all_values(spark):
    columns = [
        ("bigint", "-9223372036854775808", "+7"),
        ("bigint", None, None),
        ("double", "9223372036854775808", "1"),
        ("double", "1.0", "1"),
        ("double", "-Inf", "1e5"),
        ("boolean", "true", "FALSE"),
        ("date", "2024-02-29", None),
        ("timestamp", "2024-02-29", "2024-05-09T00:00:07.25Z"),
        ("string", "2023-02-29", "2024-01-01"),
        ("string", "1", "true"),
        ("string", "1", "1d"),
        ("string", "1", "１２"),
    ]
    expected, *rows = zip(*columns)
    df = create_local_dataframe(
        spark, rows, ", ".join(f"c{i} string" for i in range(len(columns)))
    )
    assert infer_types(df, df.columns) == list(expected)
    assert infer_types(df, df.columns[4:6], ["bigint", "double"]) == [
        "double",
        "string",
    ]


def test_type_inference_checks_values_beyond_initial_sample(spark, monkeypatch):
    monkeypatch.setattr(column_types, "FIRST_ROWS", 1)
    columns = [
        ("bigint", "1", "+7"),
        ("double", "1", "9223372036854775808"),
        ("double", "1", "1.0"),
        ("double", None, "1.5"),
        ("double", "1.5", "NaN"),
        ("string", "1.5", "1e999"),
        ("string", "1.5", "1,5"),
        ("string", "1", ""),
        ("string", "true", "1"),
        ("string", "x", "1"),
    ]
    expected, first_row, later_values = zip(*columns)
    rows = [
        first_row,
        *(
            (*first_row[:i], value, *first_row[i + 1 :])
            for i, value in enumerate(later_values)
        ),
    ]
    df = create_local_dataframe(
        spark, rows, ", ".join(f"c{i} string" for i in range(len(columns)))
    )
    assert infer_types(df.coalesce(1), df.columns) == list(expected)
    values_to_check = column_types._values_needing_type_check(
        [F.col("c4"), F.col("c5")], column_types._BIT["double"]
    )
    assert df.filter(values_to_check[0].isNotNull()).count() == 2
