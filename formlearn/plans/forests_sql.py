"""DuckDB SQL reference implementation of the exact forest in `forests`, grown level by level.

`members_<depth>` holds each tree's bootstrap sample and the node each row is assigned to. The other
forests split at bin edges and are compared with a pure Python implementation instead.
"""

from formlearn.plans import inputs_sql as sql

_NODE_KEY = "tree_no, node_no"
_CANDIDATE_KEY = f"{_NODE_KEY}, feature_index"


def _hash_expr(key_cols: str) -> str:
    return f"('0x' || left(md5(concat_ws(':', 42, {key_cols})), 15))::BIGINT"


def _class_counts_cte(depth: int) -> str:
    """Build the `classes_<depth>` CTE, which counts bootstrap samples per node and label."""
    return f"""classes_{depth} AS MATERIALIZED (
        SELECT {_NODE_KEY}, label, sum(weight)::BIGINT AS total FROM members_{depth} GROUP BY ALL)"""


def _level_ctes(depth: int, min_samples_split: int, min_samples_leaf: int) -> str:
    """Build CTEs for each node's best split, if any (`splits_<depth>`), and the next level's rows."""
    return f"""candidates_{depth} AS (
        SELECT * FROM (
            SELECT {_NODE_KEY}, unnest(range((SELECT count(*) FROM encoder))) AS feature_index
            FROM (SELECT {_NODE_KEY} FROM members_{depth} GROUP BY ALL
                  HAVING min(label) < max(label) AND count(*) >= {min_samples_split}))
        WINDOW node AS (PARTITION BY {_NODE_KEY})
        QUALIFY row_number() OVER (node ORDER BY {_hash_expr(_CANDIDATE_KEY)})
                <= sqrt(count(*) OVER node)),
    counts_{depth} AS MATERIALIZED (
        SELECT {_CANDIDATE_KEY}, x, label, sum(weight)::BIGINT AS weight, count(*) AS n_rows
        FROM members_{depth} JOIN candidates_{depth} USING ({_NODE_KEY})
        JOIN cells USING (row_no, feature_index) GROUP BY ALL),
    gaps_{depth} AS (
        SELECT *, (x + lead(x) OVER rising) / 2 AS threshold, sum(n) OVER rising AS n_left,
               sum(n) OVER (PARTITION BY {_CANDIDATE_KEY}) AS n_both
        FROM (SELECT {_CANDIDATE_KEY}, x, sum(n_rows)::BIGINT AS n FROM counts_{depth} GROUP BY ALL)
        WINDOW rising AS (PARTITION BY {_CANDIDATE_KEY} ORDER BY x)),
    sides_{depth} AS (
        SELECT *, sum(coalesce(weight, 0)) OVER (PARTITION BY {_CANDIDATE_KEY}, label ORDER BY x) AS low
        FROM gaps_{depth} JOIN classes_{depth} USING ({_NODE_KEY})
        LEFT JOIN counts_{depth} USING ({_CANDIDATE_KEY}, x, label)),
    splits_{depth} AS MATERIALIZED (
        SELECT * FROM (
            SELECT {_CANDIDATE_KEY}, threshold,
                   1 - (sum(low ** 2) / sum(low) + sum((total - low) ** 2) / sum(total - low))
                       / sum(total) AS impurity
            FROM sides_{depth} WHERE least(n_left, n_both - n_left) >= {min_samples_leaf}
            GROUP BY ALL)
        QUALIFY row_number() OVER (
            PARTITION BY {_NODE_KEY} ORDER BY round(impurity, 12), feature_index, threshold) = 1),
    members_{depth + 1} AS MATERIALIZED (
        SELECT tree_no, 2 * node_no + (x > threshold)::INT AS node_no, row_no, label, weight
        FROM members_{depth} JOIN splits_{depth} USING ({_NODE_KEY})
        JOIN cells USING (row_no, feature_index))"""


def exact_forest(
    n_estimators: int, max_depth: int, min_samples_split: int, min_samples_leaf: int
) -> str:
    """Build a query for the nodes of an exact forest fitted on the train split's TF-IDF features."""
    level_ctes = ", ".join(
        f"{_class_counts_cte(depth)}, {_level_ctes(depth, min_samples_split, min_samples_leaf)}"
        for depth in range(max_depth)
    )
    classes_union = " UNION ALL ".join(
        f"FROM classes_{depth}" for depth in range(max_depth + 1)
    )
    splits_union = " UNION ALL ".join(
        f"FROM splits_{depth}" for depth in range(max_depth)
    )
    return f"""WITH {sql.TFIDF_FEATURE_CTES}, {sql.vectors()},
    train AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS row_no, count(*) OVER () AS n
        FROM vectors WHERE split = 'train'),
    cells AS MATERIALIZED (
        SELECT row_no, generate_subscripts(features, 1) - 1 AS feature_index,
               round(unnest(features), 9) AS x
        FROM train),
    members_0 AS MATERIALIZED (
        SELECT tree_no, 1::BIGINT AS node_no, row_no, label, count(*) AS weight
        FROM (SELECT tree_no, {_hash_expr("tree_no, draw")} % n AS row_no
              FROM (SELECT row_no AS draw, n, unnest(range({n_estimators})) + 1 AS tree_no
                    FROM train))
        JOIN train USING (row_no) GROUP BY ALL),
    {level_ctes}, {_class_counts_cte(max_depth)},
    nodes AS (
        SELECT {_NODE_KEY}, sum(total)::BIGINT AS n_samples,
               1 - sum(total ** 2) / sum(total) ** 2 AS gini,
               first(label ORDER BY total DESC, label) AS majority_label
        FROM ({classes_union}) GROUP BY ALL)
    SELECT tree_no::INT AS tree_no, node_no, feature, threshold, n_samples, gini, majority_label
    FROM nodes LEFT JOIN ({splits_union}) USING ({_NODE_KEY}) LEFT JOIN encoder USING (feature_index)"""


EXACT_FOREST_JOB = exact_forest(64, 12, 2, 2)
