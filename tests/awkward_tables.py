"""Small test tables covering edge cases. All customers, files and text are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segmill.schema import TABLE_SCHEMAS

HEADER = "CustomerID,Genre,Age,Annual Income (k$),Spending Score (1-100)"
START_TIME = datetime(2025, 3, 1)

_SCHEMAS = TABLE_SCHEMAS | {
    "embeddings": "vec_id bigint, embedding array<float>, label int"
}
_GENRES = [
    "Female",
    "Male",
    "Female",
    "Male",
    None,
    "",
    " Male",
    "MÄNNLICH",
    "女性",
    "Unknown",
    "😀",
    "\uffee",
]

# Synthetic strings that exercise CSV quoting and escaping.
_NOTES = [
    *[None] * 8,
    *[
        "",
        " ",
        "  padded  ",
        '"',
        '""',
        'a "quote", a comma',
        "back\\slash\\",
        '\\"',
        "NULL",
        "\ttab\t",
    ],
    *[
        "two\nlines",
        "windows\r\nlines",
        "lone\rreturn",
        "ends\r",
        "\n",
        "#hash",
        "\ufeffmark",
    ],
    "long, " * 9000,
]

# Deliberately malformed and unusual synthetic files that cover every validation status.
UPLOAD_CONTENTS = [
    None,
    "",
    "\ufeff\r\n\n",
    HEADER,
    "Age,Genre\n",
    f"{HEADER}\n1,Male,30,40,50\n\n2,Female,NA,,7\n2,Female,31,41.5\n,Male,1,2,3\n",
    f'\ufeff{HEADER}\r\n"3.9","Fe""male, or not"," +30 ","-0.50",072\r\n-0.5, ,N/A,NULL,NaN',
    f"{HEADER},Age,Remark\n999999999999999999.9,Male,1,2,3,text,\"{'a,\"\"' * 20000}\"\n",
    "Spending Score (1-100),Annual Income (k$),Age,Genre,CustomerID\n5,6,7,Male,5000000001\n9,9,9,,1\n",
    f"{HEADER}\n1,Male,30,40,50,extra\n",
    f'{HEADER}\n1,Ma"le,30,40,50\n',
    f'{HEADER}\n1,"Male"x,30,40,50\n',
    f'{HEADER}\n1,"Ma\nle",30,40,50\n',
    f'"{HEADER}\n',
    f"\ufeff\ufeff{HEADER}\n1,Male,30,40,50\n",
    "customerid,Genre, Age\n1,Male,30\n",
    f"{HEADER}\n1,Male,30,1e3,.5\n",
    f"{HEADER}\n1234567890123456789,7,thirty,40,50\n",
    f"{HEADER}\n1,NA,30,40,50\n",
    f"{HEADER}\n1,Male,30,40,50\r",
    f"{HEADER}\n1,Male,30,40,50\n \n",
    f"{HEADER}\n"
    + "".join(
        f"{7000 + i},Male,{20 + i % 9},{i % 7 * 15 + i % 4},{i % 3 * 40}\n"
        for i in range(90)
    ),
]


def write_table(data_dir: Path, name: str, rows, file_name: str | None = None) -> None:
    """Write rows as a single-file Parquet table, or as the part file ``file_name`` in the table's directory."""
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMAS[name]))
    path = Path(data_dir, f"{name}.parquet", file_name or "")
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def model(model_id, offset_days, centers, **overrides):
    """Build a ``saved_models`` row with valid defaults, replacing any fields given in ``overrides``."""
    row = {
        "model_id": model_id,
        "saved_at": START_TIME + timedelta(days=offset_days),
        "model_version": "0.2.0",
        "algorithm": "kmeans",
        "config": (len(centers), None, None, None),
        "scaler": [
            ("annual_income", 60.0, 64.0, 32.0),
            ("spending_score", 50.0, 48.0, 16.0),
        ],
        "centers": centers,
        "personas": ["vip", "patron", None, "saver", "budget"][: len(centers)],
    }
    return tuple((row | overrides).values())


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return the rows of every test table, keyed by table name."""
    rng = random.Random(7)
    shoppers = _make_shopper_rows(rng)
    return {
        "shoppers": shoppers + shoppers[:30] + [shoppers[5]] * 130,
        "score_requests": _make_request_rows(rng),
        "upload_files": [
            (100 - i, i % 4, "list.csv", START_TIME + timedelta(days=i // 4), content)
            for i, content in enumerate(UPLOAD_CONTENTS)
        ],
        "run_labels": _labels(rng, shoppers),
        "past_runs": [
            ("bands", "kmeans", 4, None, None, 1, START_TIME),
            ("bands/again", "kmeans", 4, None, None, 2, START_TIME),
            ("equal points", "kmeans", 2, None, None, 3, START_TIME),
            ("no labels", "kmeans", 2, None, None, 4, START_TIME),
            ("one segment", "kmeans", None, None, None, 5, START_TIME),
            ("all alone", "agglomerative_ward_v2", 0, None, None, None, START_TIME),
            ("only noise", "spectral", None, 0.1, 4, None, START_TIME),
            ("zz tied", "gmm", 3, None, None, None, START_TIME + timedelta(days=9)),
            ("Ragged", "dbscan", None, 0.5, 4, None, START_TIME + timedelta(days=9)),
        ],
        "saved_models": _make_model_rows(),
        "candidate_configs": [
            (1, "K Means", None, "odd", "odd", -1.0, 0, "odd"),
            (2, "kmeans", 5, None, None, None, None, None),
            (3, "DB_SCAN", 0, None, "manhattan", 0.3, 6, None),
            (4, "dbscan", None, None, None, 0.01, 10**9, None),
            (5, "agglomerative", 3, "single", "manhattan", None, None, None),
            (6, "gmm", 2, None, None, None, None, "tied"),
            (7, None, None, None, None, None, None, None),
            (8, "kmeans", len(shoppers), None, None, None, None, None),
            (9, "agglomerative", None, None, "manhattan", None, None, None),
            (10, "dbscan", None, None, "cosine", 0.0, None, None),
        ],
        "persona_catalog": [
            ("vip", 'The "Best", Ever', "  Padded. ", "", "a", "b", "c", ""),
            ("saver", "Sparfüchse", "", " Wait,\nthen \\ sell ", "d", "e", "f", "g"),
            ("mainstream", "", "Plain", "Stay", "h", "i", "j", "k"),
        ],
        "persona_rules": [
            ("high", "high", "vip"),
            ("high", "low", "saver"),
            ("low", "low", "uncatalogued"),
            ("mid", "high", "saver"),
            ("low", None, "vip"),
            ("HIGH", "mid", "vip"),
        ],
        "embeddings": _make_embedding_rows(rng),
    }


def write_edge_case_tables(data_dir: Path, **overrides) -> None:
    """Write all test tables, replacing the rows of any table named in ``overrides``."""
    for name, rows in (make_edge_case_rows() | overrides).items():
        write_table(data_dir, name, rows)


def _maybe_null(rng, value):
    return None if rng.random() < 0.06 else value


def _make_shopper_rows(rng):
    rows = []
    for i in range(240):
        income, spending = rng.choice(
            [(25, 20), (25, 80), (55, 50), (95, 15), (95, 85)]
        )
        age = rng.randint(18, 70)
        values = [age, income + rng.randint(-40, 40) / 4, spending + rng.randint(-9, 9)]
        age, income, spending = (_maybe_null(rng, value) for value in values)
        if i % 3 == 0:
            income, spending = 61.5, 47
        mall_id = rng.choice([1, 1, 1, 1, 2, 2, 3, None])
        genre = rng.choice(_GENRES)
        note = _NOTES[i % len(_NOTES)]
        rows.append((5_000_000_000 + i, mall_id, genre, age, income, spending, note))
    rows += [(-7 - i, 4, None, None, None, 10 * i, None) for i in range(5)]
    rows += [(77 + i, 5, "Male", 33, 12.5, 3, None) for i in range(6)]
    return [
        *rows,
        (1, 6, "Female", -1, 450.0, 140, None),
        (2, 1, "Male", 125, -1.0, 0, None),
    ]


def _labels(rng, shoppers):
    rows = []
    for i, (customer_id, mall_id, _, _, income, spending, _) in enumerate(shoppers):
        quadrant = 2 * ((income or 0) > 70) + ((spending or 0) > 55)
        rows.append((customer_id, "bands", quadrant))
        rows.append((customer_id, "bands/again", 3 - quadrant if i % 9 else 0))
        if i % 10:
            segment = {4: 700, 6: 2_000_000_000}.get(
                mall_id, rng.choice([-1, quadrant])
            )
            rows.append((customer_id, "Ragged", segment))
        if i < 12:
            segment_by_run = {"one segment": 0, "only noise": -1, "all alone": i}
            rows += [(customer_id, *label) for label in segment_by_run.items()]
        if income in (61.5, 12.5) and spending in (47, 3):
            rows.append((customer_id, "equal points", int(income > 20)))
        if 20 < i < 50:
            rows.append((customer_id, "unregistered é", i % 2 - 1))
    rows += [(-999, "bands", 9), (-999, "only strangers", 0)]
    return rows + rows[:40]


def _make_request_rows(rng):
    rows = []
    for i in range(300):
        received_at = START_TIME + timedelta(
            days=rng.randint(-3, 80), hours=rng.choice([0, 0, 5, 23])
        )
        requested_at = _maybe_null(
            rng, received_at - timedelta(days=rng.choice([0, 0, 0, 20]))
        )
        values = (
            rng.choice([9, 10, 100, 101, None, *range(20, 45)]),
            rng.choice(
                [0.999, 1.0, 200.0, 200.001, None, 64.0, *map(float, range(10, 150, 7))]
            ),
            rng.choice([0, 1, 100, 101, None, 48, *range(5, 100, 5)]),
        )
        customer_id = rng.choice([None, 42, 42, *range(6)])
        genre = rng.choice([*_GENRES, "Unseen"])
        rows.append(
            (
                i,
                customer_id,
                _maybe_null(rng, i % 3),
                requested_at,
                received_at,
                genre,
                *values,
            )
        )
    rows.append((900, 7, 1, datetime(2999, 1, 1), START_TIME, None, None, None, None))
    return rows + rows[:25] + [rows[50]] * 150


def _make_model_rows():
    symmetric_centers = [[-1.0, 0.0], [1.0, 0.0]]
    return [
        model(1, 0, symmetric_centers),
        model(2, 5, symmetric_centers, model_version="0.2"),
        model(3, 10, [[math.nan, 0.0], None, [1.0], [math.inf, 1.0], [None, 0.5]]),
        model(4, 15, symmetric_centers, config=None),
        model(5, 20, [[0.0, 0.0]]),
        model(6, 20, [[0.5, 0.5], [0.5, 0.5], [0.0, 1.0, 2.0]]),
        model(
            7,
            65,
            [[-1.0, 0.0], [1.0, 0.0], [0.0, 2.0], [math.nan, math.nan], [90.0, 90.0]],
        ),
        model(8, 70, symmetric_centers, scaler=[]),
        model(
            9, 70, symmetric_centers, scaler=[None, ("spending_score", 1.0, 1.0, 1.0)]
        ),
        model(
            10,
            70,
            symmetric_centers,
            scaler=[
                ("annual_income", 1.0, 1.0, 0.0),
                ("spending_score", 1.0, 1.0, 1.0),
            ],
        ),
        model(11, 70, symmetric_centers, scaler=[("annual_income", 1.0, 1.0, 1.0)]),
        model(12, 70, symmetric_centers, algorithm="KMeans"),
        model(13, 70, []),
        model(14, 70, symmetric_centers, personas=["vip"]),
    ]


def _make_embedding_rows(rng):
    centers = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [
        (i, [value + rng.gauss(0, 1.6) for value in centers[i % 5]], i % 5 - 1)
        for i in range(150)
    ]
    rows += [(200 + i, rows[3][1], None if i else 9) for i in range(4)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [0.0] * 64,
        [math.nan] * 64,
        [None] + [1.0] * 63,
        [math.inf] * 64,
    ]
    return rows + [(300 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
