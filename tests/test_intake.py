"""Tests for customer file validation and ingestion, including reruns and failure handling."""

import random
from collections import Counter

import pytest

from segmill.errors import (
    ColumnTypeError,
    DataError,
    EmptyTableError,
    MissingColumnsError,
    SourceNotFoundError,
)
from segmill.plans import ingest
from segmill.queries.inputs import Inputs
from segmill.queries.intake import load_customer_files, validate_upload_files
from segmill.queries.intake_sql import LOAD_CUSTOMER_FILES, VALIDATE_UPLOAD_FILES
from segmill.sinks.versions import VersionedFolder
from segmill.sources.customers import read_customers
from segmill.sources.uploads import validate_files, read_upload_folder
from tests.awkward_tables import HEADER, START_TIME, write_table
from tests.comparing import assert_same_rows, collect_rows, query_duckdb


def test_edge_case_files_get_expected_verdicts(spark, awkward_dir):
    validated_df = validate_files(Inputs(spark, awkward_dir).table("upload_files"))
    rows = (
        validated_df.orderBy("file_id", ascending=False)
        .select("verdict", "culprits", "data_rows")
        .collect()
    )
    assert rows == [
        ("not_found", None, None),
        *[("empty", None, 0)] * 4,
        *[("ok", None, row_count) for row_count in (4, 2, 1, 2)],
        *[("parse_error", None, None)] * 5,
        ("missing_columns", "CustomerID", 1),
        (
            "missing_columns",
            "CustomerID|Age|Annual Income (k$)|Spending Score (1-100)",
            1,
        ),
        ("bad_type", "Annual Income (k$)|Spending Score (1-100)", 1),
        ("bad_type", "CustomerID|Genre|Age", 1),
        ("bad_type", "Genre", 1),
        ("bad_type", "Spending Score (1-100)", 1),
        ("bad_type", "CustomerID", 2),
        ("ok", None, 90),
    ]


def test_fuzzed_file_parsing_matches_reference_sql(spark, tmp_path):
    rng = random.Random(11)
    valid_csv = (
        f'{HEADER},Remark\r\n1,"Fe,male",30,40.5,50,"a ""b"""\n2.5,Male,NA,-7,\n'
    )
    # Synthetic corruption: insert, replace or delete a few characters at random positions in a valid file.
    fuzz_tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        " ",
        "\t",
        ".",
        "-",
        "7",
        "\u0663",
        "\x85",
        "\u2028",
        "\ufeff",
        "",
    ]
    files = []
    for file_id in range(1500):
        characters = list(valid_csv)
        for position in rng.sample(
            range(len(HEADER) - 3, len(valid_csv)), rng.randint(1, 3)
        ):
            characters[position] = rng.choice(fuzz_tokens) + rng.choice(
                ["", characters[position]]
            )
        files.append((file_id, 1, "list.csv", START_TIME, "".join(characters)))
    write_table(tmp_path, "upload_files", files)
    verdicts = collect_rows(validate_upload_files(spark, str(tmp_path)))
    assert {row["verdict"] for row in verdicts} >= {
        "ok",
        "parse_error",
        "missing_columns",
        "bad_type",
    }
    assert_same_rows(verdicts, query_duckdb(tmp_path, VALIDATE_UPLOAD_FILES))
    loaded_rows = collect_rows(load_customer_files(spark, str(tmp_path)))
    assert Counter(map(repr, loaded_rows)) == Counter(
        map(repr, query_duckdb(tmp_path, LOAD_CUSTOMER_FILES))
    )


def test_folder_load_is_incremental_and_idempotent(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    inbox.mkdir()
    (inbox / "first.csv").write_text(
        f"\ufeff{HEADER}\n1,Männlich,30,40,50\n", encoding="utf-8"
    )
    (inbox / "readme.txt").write_text("Not a customer list.")
    # Three deliberately invalid files that should be quarantined.
    (inbox / "too short.csv").write_text("CustomerID,Genre\n9,Male\n")
    (inbox / "blank.csv").write_text("")
    (inbox / "latin.csv").write_bytes(
        f"{HEADER}\n8,Männlich,30,40,50\n".encode("latin-1")
    )

    def load_rows():
        loaded_df = ingest.load_csv_folder(spark, str(inbox), output_dir)
        return sorted(loaded_df.select("customer_id", "genre", "age").collect())

    assert load_rows() == [(1, "Männlich", 30.0)]
    (inbox / "second.CSV").write_text(f"{HEADER}\n2,Female,,40,50\n")
    assert load_rows() == load_rows() == [(1, "Männlich", 30.0), (2, "Female", None)]
    quarantined = VersionedFolder(spark, output_dir).read_all("quarantine").collect()
    assert sorted(
        (row.file_name.rpartition("/")[2], row.verdict) for row in quarantined
    ) == [
        ("blank.csv", "empty"),
        ("latin.csv", "not_found"),
        ("too%20short.csv", "missing_columns"),
    ]


def test_corrected_file_with_same_name_is_loaded_once(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    counts = []
    # The first version is deliberately invalid.
    for age in ("thirty", "30", "30"):
        (inbox / "a.csv").write_text(f"{HEADER}\n1,Male,{age},40,50\n")
        counts.append(
            ingest.load_csv_folder(spark, str(inbox), str(tmp_path / "out")).count()
        )
    assert counts == [0, 1, 1]


def test_missing_source_error_includes_path(spark, tmp_path):
    for reader in (read_upload_folder, read_customers):
        with pytest.raises(SourceNotFoundError, match="nowhere"):
            reader(spark, str(tmp_path / "nowhere"))


def test_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, awkward_dir, tmp_path
):
    shoppers_df, files_df = (
        Inputs(spark, awkward_dir).table(name) for name in ("shoppers", "upload_files")
    )
    single_batch_rows = collect_rows(
        ingest.merge_uploads(shoppers_df, files_df, str(tmp_path / "once"))
    )
    for predicate in ("file_id < 94", "file_id >= 94", "file_id % 2 = 1"):
        incremental_df = ingest.merge_uploads(
            shoppers_df, files_df.filter(predicate), str(tmp_path / "steps")
        )
    assert_same_rows(collect_rows(incremental_df), single_batch_rows)


def test_read_customers_casts_csv_columns(spark, tmp_path):
    path = tmp_path / "customers.csv"
    path.write_text(f'Remark,{HEADER}\n"a, b",0001,Male,19,15.5,39\n,2,Female,NA,,81\n')
    rows = read_customers(spark, str(path)).collect()
    assert rows == [(1, "Male", 19, 15.5, 39), (2, "Female", None, None, 81)]


# Each synthetic input fails one validation check.
@pytest.mark.parametrize(
    ("content", "error"),
    [
        ("", EmptyTableError),
        (HEADER, EmptyTableError),
        ("CustomerID,Genre\n1,Male\n", MissingColumnsError),
        (f"{HEADER}\n1,Male,19,15,39\n2,Male,old,15,39\n", ColumnTypeError),
        (f"{HEADER}\n1,0,19,15,39\n", ColumnTypeError),
        (f"{HEADER}\n1,Male,19,15,39\n1,Male,20,15,39\n", DataError),
        (f"{HEADER}\n,Male,19,15,39\n", DataError),
    ],
)
def test_invalid_csv_fails_entire_read(spark, tmp_path, content, error):
    path = tmp_path / "customers.csv"
    path.write_text(content)
    with pytest.raises(error):
        read_customers(spark, str(path))
