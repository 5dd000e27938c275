"""Builds a deliberately corrupted copy of the sample tables. All added values are synthetic."""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from formlearn.schema import ANSWERS, MULTISELECTS, RATINGS, TABLE_SCHEMAS, TEXTS

EDGE_CASE_RATINGS = [
    "0",
    "007",
    "10",
    "4.7",
    " 3",
    "-1",
    "３",
    "2147483648",
    "40000",
    "1.#IND",
    "x",
    None,
]
EDGE_CASE_OPTIONS = [
    "number crunching",
    "Number crunching;Number crunching",
    "N/A",
    " ",
    ",",
    None,
]
EDGE_CASE_TEXTS = [
    "  padded code  ",
    'quoted "code", back\\slash \\" and\r\nline\nbreaks\r',
    "café cafe\u0301 code2 my_code \U0001d400code code\U0001f642code \u212aelvin",
    "code " * 700,
    "#code",
    "the and",
    "None",
    "none",
    None,
]
EDGE_CASE_ANSWERS = {
    **dict.fromkeys(RATINGS, EDGE_CASE_RATINGS),
    **dict.fromkeys(MULTISELECTS, EDGE_CASE_OPTIONS),
    **dict.fromkeys(TEXTS, EDGE_CASE_TEXTS),
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    source_tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet") for name in TABLE_SCHEMAS
    }
    tables = {name: table.to_pylist() for name, table in source_tables.items()}
    rng = random.Random(7)
    for add_edge_cases in (
        _add_form_edge_cases,
        _add_edit_edge_cases,
        _add_export_edge_cases,
        _add_run_edge_cases,
        _forest,
        _add_embedding_edge_cases,
    ):
        add_edge_cases(tables, rng)
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows, source_tables[name].schema)
        pq.write_table(table, target_dir / f"{name}.parquet")


def _add_form_edge_cases(tables: dict, rng: random.Random) -> None:
    responses, submissions = tables["responses"], tables["submissions"]
    for form in responses + submissions:
        if rng.random() < 0.4:
            question = rng.choice(ANSWERS)
            form[question] = rng.choice(EDGE_CASE_ANSWERS[question])
    for form, label in zip(
        responses[10::9], ["N/A", None, "askorvo", "Éa", "Éa", "Zed "]
    ):
        form["label"] = label
    # Add skew: a third of all rows duplicate one form, and a third belong to one student.
    responses += [
        {**responses[0], "row_id": -i, "student_id": -(i % 40)} for i in range(1, 200)
    ]
    responses += [
        {**form, "row_id": 2**62 + form["row_id"], "student_id": 5}
        for form in responses[:200]
    ]
    submissions[0].update(dict.fromkeys(ANSWERS), student_id=5)
    submissions[1].update(dict.fromkeys(ANSWERS, "N/A"), submitted_at=None)
    submissions += [
        {**form, "arrival_no": -form["arrival_no"], "submission_id": 1}
        for form in submissions[:25]
    ]


def _add_edit_edge_cases(tables: dict, rng: random.Random) -> None:
    edits = tables["response_edits"]
    for i, edit in enumerate(edits[:]):
        edit_kind = rng.choice(["upsert", "delete", "Delete"])
        edited_at = rng.choice(edits)["edited_at"]
        edits.append({**edit, "edit_id": -i, "edit_kind": edit_kind, "label": None})
        edits.append(
            {**edit, "edit_id": 10_000 + i, "row_id": 3, "edited_at": edited_at}
        )
    edits += edits[::3]


def _add_export_edge_cases(tables: dict, rng: random.Random) -> None:
    files = tables["survey_files"]
    headers = [question["header_text"] for question in tables["questions"]]
    column_names = [question["column_name"] for question in tables["questions"]]
    forms = [[form[name] for name in column_names] for form in tables["responses"][:60]]

    def to_csv(rows: list[list], **dialect) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, **dialect).writerows(rows)
        return buffer.getvalue()

    malformed_rows = [
        forms[0][:-1],
        forms[1] + [""],
        [],
        [""],
        [" "],
        ["12\n", *forms[2][1:]],
    ]
    csv_texts = [
        "",
        "\ufeff\r\n\n",
        to_csv([headers]),
        "\ufeff"
        + to_csv([headers, *forms], quoting=csv.QUOTE_ALL).removesuffix("\r\n"),
        "\n" + to_csv([row[::-1] for row in [headers, *forms[:20]]]),
        to_csv(
            [
                headers,
                *malformed_rows,
                ["1" * 19, *forms[3][1:]],
                ["007", *forms[4][1:]],
            ]
        ),
        to_csv(
            [
                [*headers, "label", "", "notes"],
                *[[*form, "x", "y", "z"] for form in forms[:9]],
            ]
        ),
        to_csv([row[2:-1] for row in [headers, *forms[:9]]]),
        to_csv([row[:1] + row[2:] for row in [headers, *forms[:9]]]),
        to_csv([[header.upper() for header in headers], *forms[:3]]),
    ]
    for i, csv_text in enumerate(csv_texts):
        name = rng.choice(["a b/ü.csv", "A B/ü.csv", f"{i}.csv", files[0]["file_name"]])
        export = {"file_id": -i, "file_name": name, "csv_text": csv_text}
        files.append({**rng.choice(files), **export})


def _add_run_edge_cases(tables: dict, rng: random.Random) -> None:
    runs = tables["model_runs"]
    predictions = tables["run_predictions"]
    for run in runs[::5]:
        run[rng.choice(["k", "n_estimators", "max_depth", "min_samples_leaf"])] = None
    runs[1]["model_kind"] = "KNN"
    for run_id, prediction in ((-1, None), (-2, "nobody"), (-3, "Éa")):
        runs.append({**runs[-1], "run_id": run_id, "search_id": -1, "trial_no": 1})
        for form in tables["responses"]:
            split = rng.choice(["train", "val", "test", "Val"])
            overrides = {"run_id": run_id, "row_id": form["row_id"], "split": split}
            predictions.append(
                {**rng.choice(predictions), **overrides, "prediction": prediction}
            )
    predictions.append({**predictions[0], "run_id": -4, "row_id": -(10**9)})
    predictions += predictions[::7]


def _forest(tables: dict, rng: random.Random) -> None:
    features = [
        "mood",
        "use_text",
        "use_text:the",
        "best_tasks:",
        "verify_rating:3",
        None,
    ]
    invalid_weights = [
        {"label": None, "weight": 9},
        {"label": "Éa", "weight": None},
        None,
    ]
    nodes = [
        n for n in tables["forest_nodes"] if n["node_no"] == 1 or rng.random() > 0.03
    ]
    for node in nodes:
        node["tree_id"] = 100 - 7 * node["tree_id"]
        if rng.random() < 0.05:
            node.update(feature=rng.choice(features), fill_value=rng.choice([0.0, 9.0]))
        if rng.random() < 0.02:
            node["threshold"] = None
        if rng.random() < 0.1:
            node["class_weights"] += [
                rng.choice(invalid_weights),
                node["class_weights"][0],
            ]
    tables["forest_nodes"] = nodes


def _add_embedding_edge_cases(tables: dict, rng: random.Random) -> None:
    rows = tables["embeddings"]
    vector = rows[0]["embedding"]
    invalid_vectors = [
        None,
        [],
        vector[1:],
        *([value, *vector[1:]] for value in (None, float("nan"), -1e999)),
    ]
    for row, embedding in zip(rows[1:], invalid_vectors + [vector] * 150):
        row["embedding"] = embedding
    rng.choice(rows[200:])["label"] = None
