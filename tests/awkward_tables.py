"""Small payment tables covering edge cases. All rows, including corrupt lines, are synthetic."""

import datetime
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from rarelens import INTERCEPT, PAYMENTS
from rarelens.sources.tables import SCHEMAS

FEATURES = PAYMENTS.features
INVALID_VALUES = [None, math.nan, math.inf, -math.inf]
START_TIME = datetime.datetime(2024, 5, 9, tzinfo=datetime.timezone.utc)
HEADER = ",".join(PAYMENTS.data_columns)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def write(tables, folder):
    """Write each table's list of dicts as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        write_table(name, tables.get(name, []), folder / f"{name}.parquet")
    return str(folder)


def write_table(name, rows, path):
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def make_tables(seed=5):
    rng = np.random.default_rng(seed)
    history = _make_history(rng)
    feed = _make_feed(rng, history)
    tables = {
        "card_txns": history,
        "txn_csv_lines": _make_csv_lines(rng),
        "txn_feed": feed,
        "label_reports": _make_reports(rng, history, feed),
        "score_log": _make_score_log(rng, history),
        "model_terms": _make_model_terms(rng),
        "what_if_requests": _make_requests(),
        "embeddings": _make_embeddings(rng),
    }
    return {
        name: [rows[i] for i in rng.permutation(len(rows))]
        for name, rows in tables.items()
    }


def _random_choice(rng, options):
    return options[rng.integers(len(options))]


def _make_features(rng, is_fraud):
    values = rng.normal(0.25 * is_fraud, 1, len(FEATURES))
    values[0] = rng.integers(-30_000, 200_000)
    values[-2] = rng.integers(3)
    values[-1] = 0.0 if rng.random() < 0.4 else round(rng.lognormal(3, 1), 2)
    return dict(zip(FEATURES, values.tolist()))


def _make_history(rng):
    rows = []
    for i in range(1500):
        is_fraud = int(rng.random() < 0.1)
        merchant_id = _random_choice(rng, [7, 7, None, int(rng.integers(200))])
        rows.append(
            {"txn_id": 3 * i - 90, "merchant_id": merchant_id, "class": is_fraud}
            | _make_features(rng, is_fraud)
        )
    duplicate_features = _make_features(rng, 1)
    for row in rows[100:112]:
        row.update(duplicate_features, **{"class": 1})
    rows[112].update(duplicate_features, **{"class": 0})
    for row in rows[::40]:
        row[_random_choice(rng, FEATURES[:5])] = _random_choice(rng, INVALID_VALUES)
        row[_random_choice(rng, FEATURES[:5])] = _random_choice(rng, INVALID_VALUES)
    for row in rows[::55]:
        row["class"] = _random_choice(rng, [None, -1, 2])
    rows[-1]["txn_id"] = 2**63 - 1
    return rows


def _make_feed(rng, history):
    ids = [10_000 + i for i in range(400)] + [row["txn_id"] for row in history[:10]]
    rows = [
        {
            "txn_id": i,
            "merchant_id": _random_choice(rng, [7, None]),
            "received_at": _random_timestamp(rng, 10**6),
        }
        | _make_features(rng, i % 7 == 0)
        for i in ids
    ]
    for row, invalid_value in zip(rows, INVALID_VALUES):
        row["time"] = invalid_value
    # Hours that overflow a bigint. These rows are incomplete so they cannot dominate feature sums.
    rows[4].update(time=1e30, v1=None)
    rows[5].update(time=-1e30, v1=None)
    rows[8]["amount"] = None
    return rows + rows[:20] + [rows[30]] * 200


def _random_timestamp(rng, max_offset_seconds):
    return START_TIME + datetime.timedelta(
        seconds=int(rng.integers(max_offset_seconds))
    )


def _make_reports(rng, history, feed):
    ids = sorted({row["txn_id"] for row in feed + history[:200]}) + [999_999]
    rows = [
        {
            "report_id": report_id,
            "txn_id": _random_choice(rng, ids) if report_id % 3 else 10_050,
            "reported_at": _random_timestamp(rng, 3),
            "class": _random_choice(rng, [0, 0, 0, 0, 1, 1, None, 9]),
        }
        for report_id in range(1400)
    ]
    return rows + rows[:50]


def _make_score_log(rng, history):
    def maybe_inject_edge_case(value):
        return (
            _random_choice(rng, [*INVALID_VALUES, -1.0, 1.5, -0.0, 0.0, 1.0])
            if rng.random() < 0.15
            else value
        )

    scorers = {
        "smooth": (history, lambda row: maybe_inject_edge_case(rng.random())),
        "Smooth ": (
            history[:300],
            lambda row: maybe_inject_edge_case(round(rng.random(), 1)),
        ),
        "stuck": (history, lambda row: 0.5),
        "silent": (history[90:130], lambda row: None),
        "été": (
            [row for row in history if row["class"] == 0][:30],
            lambda row: rng.random(),
        ),
        "alarmed": (
            [row for row in history if row["class"] == 1][:9],
            lambda row: rng.random(),
        ),
        "lost": ([{"txn_id": 999_999}], lambda row: 0.3),
    }
    rows = [
        {"txn_id": row["txn_id"], "scorer": name, "prob": score_fn(row)}
        for name, (input_rows, score_fn) in scorers.items()
        for row in input_rows
    ]
    return rows + rows[:200] + [rows[5]] * 500


def _make_model_terms(rng):
    def make_model(scale):
        slopes = dict(
            zip(FEATURES, rng.normal(0.1 * scale, 0.2 * scale, len(FEATURES)).tolist())
        )
        return {
            INTERCEPT: -2.0,
            **slopes,
            "time": -2e-6 * scale,
            "amount": 1e-3 * scale,
        }

    models = {
        "champion": make_model(1),
        "wild": make_model(400),
        "flat": make_model(0),
        "Champion": {term.upper(): value for term, value in make_model(1).items()},
        "short": dict(list(make_model(1).items())[:-1]),
        "long": make_model(1) | {"merchant_id": 0.1},
        "unsure": make_model(1) | {"v3": math.nan},
        "boundless": make_model(1) | {INTERCEPT: math.inf},
    }
    return [
        {"model_name": name, "term": term, "estimate": estimate}
        for name, terms in models.items()
        for term, estimate in terms.items()
    ]


def _make_requests():
    requests = [
        *[
            ("champion", "amount", value)
            for value in (10.0, 10.0, 0.0, -0.0, 5e9, -5e9, *INVALID_VALUES)
        ],
        *[("wild", name, 1.0) for name in ("V2", "time", " v2", "class", None)],
        *[
            (model, "v1", -2.0)
            for model in ("flat", "Champion", "short", "nobody", None)
        ],
        (None, None, None),
    ]
    columns = ("request_id", "model_name", "var_name", "set_value")
    return [dict(zip(columns, (i, *request))) for i, request in enumerate(requests)]


def _make_embeddings(rng):
    vectors = rng.normal(size=(120, 64)).tolist()
    vectors[10:19] = [vectors[10]] * 9
    vectors[30:35] = [
        None,
        [],
        vectors[32][:63],
        [None, *vectors[33][1:]],
        [math.nan] * 64,
    ]
    labels = [-1] * 60 + [4] * 54 + [5] * 3 + [6, None, None]
    return [
        {"vec_id": i, "embedding": vector, "label": label}
        for i, (vector, label) in enumerate(zip(vectors, labels))
    ]


def make_csv_line(rng, **overrides):
    is_fraud = int(rng.random() < 0.15)
    values = {name: repr(x) for name, x in _make_features(rng, is_fraud).items()} | {
        "class": f'"{is_fraud}"'
    }
    return ",".join((values | overrides).values())


def _make_csv_lines(rng):
    valid_fields = [
        "5.",
        "-.5",
        "+1E+00",
        ' "2" ',
        "",
        '""',
        "NA",
        '"NA"',
        "1e-400",
        "0" * 250 + "1",
    ]
    invalid_fields = [
        "NaN",
        "Inf",
        "na",
        "1e999",
        "9" * 400,
        "１２",
        '" 5"',
        '"',
        '"5',
        "1d",
        ".",
        "0x1",
        "\t1",
    ]
    edge_case_lines = [
        make_csv_line(rng, v3=text) for text in valid_fields + invalid_fields
    ]
    edge_case_lines += [
        make_csv_line(rng, **{"class": text})
        for text in ("1.0", "-0", "2", "0.5", "NA", "x")
    ]
    edge_case_lines += [
        "",
        "   ",
        HEADER,
        "1,2,3",
        make_csv_line(rng) + ",",
        make_csv_line(rng) * 40,
        "," * 30,
    ]
    edge_case_lines += [make_csv_line(rng) + " "]

    def make_valid_lines(count):
        return [make_csv_line(rng) for _ in range(count)]

    files = {
        "big.csv": [
            HEADER,
            *make_valid_lines(700),
            *edge_case_lines,
            *make_valid_lines(1) * 3,
        ],
        "Zed 100%+é=.csv": [
            ", ".join(f'"{n.upper()}"' for n in PAYMENTS.data_columns),
            *make_valid_lines(90),
        ],
        "_day/one.csv": [HEADER, *make_valid_lines(5)],
        "": [HEADER, *make_valid_lines(2)],
        "only_header.csv": [HEADER],
        "blank_first.csv": ["", HEADER, *make_valid_lines(3)],
        "clash.csv": [HEADER.replace("v2,", "V1,"), *make_valid_lines(3)],
        "narrow.csv": ["a,B,b", "1,x,", "+2,3.5,NA", "1,2", ""],
    }
    return [
        {"file_name": name, "line_no": 2 * i - 3, "line_text": line}
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
