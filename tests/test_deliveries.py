"""Test the landed file jobs against a character-by-character reference parser."""

import json
import math
import random
import re
from datetime import datetime

import pandas as pd
import pytest

from starsieve.domain.catalogs import CATALOGS
from starsieve.domain.features import FEATURES, feature_columns
from starsieve.plans.deliveries.discovering import (
    discover_catalog_files,
    resolve_column_aliases,
    union_discovered_files,
)
from starsieve.plans.deliveries.inspecting import (
    label_landed_files,
    parse_landed_files,
    profile_landed_files,
    validate_landed_files,
)
from starsieve.plans.scoring.own_files import score_landed_files
from starsieve.sources.files import MISSING_TOKENS
from tests.brute_force import best_model_verdicts
from tests.helpers import assert_same_rows, read_arrow, write_tables

# Synthetic edge cases, including deliberately corrupt files.
EDGE_CASE_FILES = [
    *[
        ("koi.csv", text)
        for text in (
            None,
            "",
            "\ufeff",
            " \n\t ",
            "a,b",
            "a,b\n\n\r\n",
            '""\n""',
            "a\n \n",
            "a\nx\r",
        )
    ],
    *[
        ("koi.CSV", text)
        for text in (
            'a\n"open',
            'a\n"x"y',
            "a\n1,2",
            'a,b\n5" disc,"say ""hi"""',
            "a\rb,c\n1\r2,\\",
        )
    ],
    (
        "toi.csv",
        '\ufefftoi,toi,period,Disp\n1,2, 3 ,1.9\n"NA",,n/a,-0.5\n3\n4,4,4.2d,2',
    ),
    (
        "k2.csv",
        'name,disposition\n"'
        + 'long "" cell,\n' * 20_000
        + '",fp\n'
        + "b,Confirmed\n" * 3_000,
    ),
    ("wide.csv", ",".join(f"c{i}" for i in range(3_000)) + "\n1"),
    *[
        ("koi.json", text)
        for text in (
            "[]",
            "[{}]",
            "{}",
            "[1]",
            "null",
            '["{}"]',
            "[{'a': 1}]",
            '[{"a": NaN}]',
            '[{"a": 1}] x',
        )
    ],
    (
        "tess.json",
        '[{"b": 1, "a": [1, {"c": "é"}], "b": true}, {"z": " 2e3", "a": null, "b": "None"}, {"disp": 0.0}]',
    ),
    *[(name, "a\n1") for name in ("koi.txt", "csv", "koi.csv\n", "koi.csv.bak")],
]


def csv_records(text: str) -> list[list[str]] | None:
    records, record, state, pos = [], [""], "start", 0
    while pos < len(text):
        token = "\r\n" if text.startswith("\r\n", pos) else text[pos]
        pos += len(token)
        if state == "quoted":
            state, record[-1] = (
                ("closed", record[-1]) if token == '"' else (state, record[-1] + token)
            )
        elif token == '"' and state != "plain":
            state, record[-1] = "quoted", record[-1] + (
                '"' if state == "closed" else ""
            )
        elif token == ",":
            state, record = "start", [*record, ""]
        elif token.endswith("\n"):
            records += [record] if state != "start" or len(record) > 1 else []
            state, record = "start", [""]
        elif state == "closed":
            return None
        else:
            state, record[-1] = "plain", record[-1] + token
    records += [record] if state != "start" or len(record) > 1 else []
    return (
        None
        if state == "quoted" or max(map(len, records)) > len(records[0])
        else records
    )


def json_records(text: str) -> list[list[str]] | None:
    try:
        objects = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    if type(objects) is not list or {type(item) for item in objects} - {dict}:
        return None
    header = list({key: None for item in objects for key in item})
    to_json = json.JSONEncoder(separators=(",", ":"), ensure_ascii=False).encode
    return [
        header,
        *(
            [
                value if type(value := item.get(key)) is str else to_json(value)
                for key in header
            ]
            for item in objects
        ),
    ]


def typed(field: str) -> float | str | None:
    if re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", field, re.ASCII
    ) and math.isfinite(float(field)):
        return float(field)
    return None if field in MISSING_TOKENS else field


class File:
    def __init__(self, file_id, delivery_id, folder, file_name, file_text, **_):
        self.id = file_id
        self.delivery = delivery_id
        self.folder = folder
        self.name = file_name
        self.size = len((file_text or "").encode())
        self.format = next(
            (ext for ext in ("csv", "json") if file_name.lower().endswith(f".{ext}")),
            None,
        )
        hints = {"koi": "koi|kepler|cumulative", "toi": "toi|tess", "k2": "k2"}
        self.source = next(
            (
                source
                for source, hint in hints.items()
                if re.search(hint, file_name.lower())
            ),
            None,
        )
        text = (file_text or "").removeprefix("\ufeff")
        self.status = "unsupported" if not self.format else "empty"
        if self.format and text.strip():
            records = (csv_records if self.format == "csv" else json_records)(text)
            self.status = (
                "corrupt" if records is None else "ok" if len(records) > 1 else "empty"
            )
            self.header, *self.rows = records or [[]]

    def fields(self, col_idx: int) -> list[str]:
        return [row[col_idx] if col_idx < len(row) else "" for row in self.rows]

    def column(self, name: str | None) -> list[str]:
        return self.fields(self.header.index(name)) if name else [""] * len(self.rows)

    def first_of(self, names) -> str | None:
        return next((name for name in names if name in self.header), None)


@pytest.fixture(scope="module")
def delivered(odd, tmp_path_factory):
    base_table = read_arrow(odd, "landed_files")
    rng = random.Random(6)
    tokens = ["a", "1", "1.0", ",", ",", '"', '""', "\n", "\r\n", "\r", " ", "\\"]
    fuzzed_files = [
        (
            "k2.csv",
            "name,period,disposition\n"
            + "".join(rng.choices(tokens, k=rng.randrange(12))),
        )
        for _ in range(1_500)
    ]
    extra_rows = [
        dict(
            zip(
                base_table.column_names,
                (
                    10**6 + i,
                    10**6 + i // 2,
                    "datasets",
                    name,
                    datetime(2025, 1, 1),
                    text,
                ),
            )
        )
        for i, (name, text) in enumerate(EDGE_CASE_FILES + fuzzed_files)
    ]
    table = base_table.from_pylist(
        base_table.to_pylist() + extra_rows, base_table.schema
    )
    return write_tables(tmp_path_factory.mktemp("delivered"), landed_files=table), [
        File(**row) for row in table.to_pylist()
    ]


@pytest.fixture
def usable(delivered) -> list[File]:
    return [file for file in delivered[1] if file.status == "ok"]


@pytest.fixture
def chosen(usable) -> list[File]:
    folders = ["cleaned_datasets", "data/sanitized", "datasets"]
    candidates = [
        file
        for file in usable
        if file.source and file.folder in folders and file.name.endswith(".csv")
    ]
    candidates.sort(
        key=lambda file: (folders.index(file.folder), file.id), reverse=True
    )
    return list({(file.delivery, file.source): file for file in candidates}.values())


def test_validation(spark, delivered):
    expected = [
        (
            file.id,
            file.format,
            file.status,
            *(
                (len(file.rows), len(file.header))
                if file.status == "ok"
                else (None, None)
            ),
        )
        for file in delivered[1]
    ]
    assert {row[2] for row in expected} == {"ok", "empty", "corrupt", "unsupported"}
    assert_same_rows(validate_landed_files(spark, delivered[0]), expected)


def test_cell_parsing(spark, delivered, usable):
    expected = [
        (
            file.id,
            row_number,
            col_idx + 1,
            name,
            *((value, None) if type(value) is float else (None, value)),
        )
        for file in usable
        for col_idx, name in enumerate(file.header)
        for row_number, value in enumerate(map(typed, file.fields(col_idx)), 1)
        if value is not None
    ]
    assert_same_rows(parse_landed_files(spark, delivered[0]), expected)


def test_column_profiles(spark, delivered, usable):
    expected = []
    for file in usable:
        for i, name in enumerate(file.header):
            values = [
                value for value in map(typed, file.fields(i)) if value is not None
            ]
            col_type = (
                "all_missing"
                if not values
                else "categorical" if str in map(type, values) else "numeric"
            )
            min_max = (
                (min(values), max(values)) if col_type == "numeric" else (None, None)
            )
            expected.append(
                (
                    file.id,
                    i + 1,
                    name,
                    col_type,
                    len(values),
                    len(file.rows) - len(values),
                    len(set(values)),
                    *min_max,
                )
            )
    assert_same_rows(profile_landed_files(spark, delivered[0]), expected)


def test_label_counts(spark, delivered, usable):
    expected = []
    for file in usable:
        fallback_columns = [name for name in file.header if "disp" in name.lower()]
        name = file.first_of(
            [
                "is_confirmed",
                "disposition",
                "koi_disposition",
                "tfopwg_disp",
                *fallback_columns,
            ]
        )
        values = [value for value in map(typed, file.column(name)) if value is not None]
        if is_numeric := str not in map(type, values):
            labels = list(map(int, values))
        else:
            texts = [str(value).upper() for value in values]
            labels = [
                (
                    1
                    if text == "CONFIRMED"
                    else (
                        0
                        if text in ("FALSE POSITIVE", "REFUTED") or "FP" in text
                        else None
                    )
                )
                for text in texts
            ]
        stats = (
            is_numeric,
            labels.count(1),
            labels.count(0),
            len(file.rows) - labels.count(1) - labels.count(0),
        )
        expected.append((file.id, name, *(stats if name else [None] * 4)))
    assert_same_rows(label_landed_files(spark, delivered[0]), expected)


def test_discovery(spark, delivered, chosen):
    expected = [
        (file.delivery, file.source, file.id, file.folder, file.name, len(file.rows))
        for file in chosen
    ]
    assert_same_rows(discover_catalog_files(spark, delivered[0]), expected)


def test_union(spark, delivered, chosen):
    expected = []
    for file in chosen:
        columns = [
            file.column(file.first_of(aliases))
            for aliases in CATALOGS[file.source].aliases[:5]
        ]
        for row_number, fields in enumerate(zip(*columns), 1):
            texts = [None if field in MISSING_TOKENS else field for field in fields[:2]]
            numbers = [
                value if type(value) is float else None
                for value in map(typed, fields[2:])
            ]
            expected.append(
                (file.id, row_number, file.delivery, file.source, *texts, *numbers)
            )
    assert_same_rows(union_discovered_files(spark, delivered[0]), expected)


def test_alias_resolution(spark, delivered, usable):
    expected = [
        (
            file.id,
            aliases[0],
            file.source,
            file.first_of(aliases),
            file.first_of(aliases) is not None,
        )
        for file in usable
        if file.source
        for aliases in CATALOGS[file.source].aliases
    ]
    assert_same_rows(resolve_column_aliases(spark, delivered[0]), expected)


def test_scores_every_row(spark, odd, out, delivered, usable):
    column_mappings = [
        dict(zip(FEATURES, FEATURES)),
        *map(feature_columns, ("koi", "toi", "k2")),
    ]
    rows, missing_features = {}, {}
    for file in usable:
        headers = [
            file.first_of(mapping.get(feature) for mapping in column_mappings)
            for feature in FEATURES
        ]
        missing_features[file.id] = [
            feature for feature, header in zip(FEATURES, headers) if header is None
        ]
        for row_number, fields in enumerate(zip(*map(file.column, headers)), 1):
            rows[file.id, row_number] = tuple(
                value if type(value) is float else None for value in map(typed, fields)
            )
    distinct_rows = list(set(rows.values()))
    scored_pdf = best_model_verdicts(
        pd.DataFrame(distinct_rows, columns=FEATURES, dtype=float), odd
    )
    predictions = dict(zip(distinct_rows, scored_pdf.itertuples(index=False)))
    expected = [
        (*key, len(values) - values.count(None), *predictions[values])
        for key, values in rows.items()
    ]
    assert_same_rows(
        score_landed_files(spark, delivered[0], out.path, model_dir=odd), expected
    )

    version = out.latest("file_predictions")
    metadata = [
        (file.id, file.name, file.status, file.size, missing_features.get(file.id))
        for file in delivered[1]
    ]
    assert_same_rows(version.read_table("files"), metadata)
    totals_df = version.read_table("summaries").select("file_id", "total")
    assert_same_rows(totals_df, [(file.id, len(file.rows)) for file in usable])
