"""Small document tables and helpers for the corpus tests. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from segmill.runtime import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string"
LABEL_SCHEMA = "doc_id long, quality int"

# Column names that the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "record key size rank range kept node content stratum counts found text_hash shard slot row order draw "
    "good findings part entry conversation fingerprint sampling_key base_failed"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vo dé ü".split()
    word_ids = (int(10 ** rng.uniform(0.7, 4)) for _ in range(num_words))
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "One"),
    (5, "one  TWO"),
    (6, "ÉCOLE école İstanbul ß 漢字 😀 a b c  d\u0085 e\x1cf \x00 end"),
    (7, "It's 12,345 <|endoftext|> they'll  go\n\n\tnow   　 x  "),
    (8, "same line\nsame line\nsame line \n\n\n# a * b $ c % d & e | f < g > h"),
    (9, generate_text(1)),
    (9, generate_text(1)),
    (10, generate_text(1)),
    (11, generate_text(2)),
    (11, generate_text(3)),
    (None, generate_text(2)),
    (None, generate_text(4)),
    (None, None),
    (-5, generate_text(4).replace(" ", "  ")),
    (2**62, generate_text(5, 60_000)),
    (12, "ab" * 20_000),
]


def documents(spark, rows, num_partitions: int = 3):
    """Create a documents DataFrame from (doc_id, text) pairs, with ``lang`` set to "en"."""
    return (
        create_small_df(spark, rows, DOCUMENT_SCHEMA)
        .withColumn("lang", lit("en"))
        .repartition(num_partitions)
    )


def with_conflicting_columns(df):
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(extra_columns | {"a.b c": create_map(lit("x"), lit(1))})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def query_documents(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(data_dir, "documents.parquet"))
        )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]
