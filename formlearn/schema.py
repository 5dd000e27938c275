"""Survey column names and the declared schemas of the input tables."""

RATINGS = ("academic_rating", "subopt_rating", "references_rating", "verify_rating")
MULTISELECTS = ("best_tasks", "subopt_tasks")
TEXTS = ("use_text", "subopt_text", "verify_text")

# The nine answer columns, in the order they appear on the form.
ANSWERS = (
    "use_text",
    "academic_rating",
    "best_tasks",
    "subopt_rating",
    "subopt_tasks",
    "subopt_text",
    "references_rating",
    "verify_rating",
    "verify_text",
)
SURVEY_COLUMNS = ("student_id", *ANSWERS, "label")

SPLITS = ("train", "val", "test")

_ANSWER_FIELDS = ", ".join(f"{name} string" for name in ANSWERS)
SURVEY_FIELDS = f"student_id bigint, {_ANSWER_FIELDS}, label string"

TABLE_SCHEMAS = {
    "responses": f"row_id bigint, {SURVEY_FIELDS}",
    "submissions": (
        "arrival_no bigint, submission_id bigint, student_id bigint, submitted_at timestamp, "
        f"{_ANSWER_FIELDS}"
    ),
    "response_edits": (
        f"edit_id bigint, row_id bigint, edited_at timestamp, edit_kind string, {SURVEY_FIELDS}"
    ),
    "survey_files": "file_id bigint, file_name string, exported_at timestamp, csv_text string",
    "export_pieces": "piece_id bigint, file_id bigint, file_name string, piece_text string",
    "model_runs": (
        "run_id bigint, search_id bigint, trial_no int, model_kind string, k int, "
        "n_estimators int, max_depth int, min_samples_split int, min_samples_leaf int, "
        "started_at timestamp"
    ),
    "run_predictions": (
        "run_id bigint, row_id bigint, split string, prediction string, scored_at timestamp"
    ),
    "forest_nodes": (
        "tree_id bigint, node_no bigint, feature string, threshold double, fill_value double, "
        "class_weights array<struct<label: string, weight: bigint>>"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "questions": "column_name string, header_text string, is_required boolean",
    "task_options": "option_id bigint, option_text string, is_basic boolean",
    "stop_words": "word string",
    "missing_tokens": "token string",
}
