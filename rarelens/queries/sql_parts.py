"""Shared DuckDB fragments used to build the queries' ``*_SQL`` statements."""

from __future__ import annotations

from rarelens.layout import INTERCEPT, PAYMENTS

FEATURE_LIST = ", ".join(PAYMENTS.features)
FEATURE_NAMES = str(list(PAYMENTS.features))
COLUMN_NAMES = str(list(PAYMENTS.data_columns))
TERM_NAMES = str([INTERCEPT, *PAYMENTS.features])

IS_COMPLETE = (
    "coalesce(" + " AND ".join(f"isfinite({x})" for x in PAYMENTS.features) + ", false)"
)

COMPLETE_CTE = f"complete AS (SELECT * FROM card_txns WHERE {IS_COMPLETE})"
USABLE_CTE = (
    f"usable AS (SELECT * FROM card_txns WHERE class IN (0, 1) AND {IS_COMPLETE})"
)
TOTALS_CTE = f"""{USABLE_CTE},
totals AS (
    SELECT count(*) FILTER (class = 1) AS p, count(*) FILTER (class = 0) AS n FROM usable
)"""

# One row per valid saved model; ``b`` lists its intercept and slopes.
MODELS_CTE = f"""models AS (
    SELECT model_name, list(estimate ORDER BY list_position({TERM_NAMES}, term)) AS b
    FROM model_terms
    GROUP BY model_name
    HAVING list_sort(list(term)) = list_sort({TERM_NAMES}) AND bool_and(isfinite(estimate))
)"""
CHAMPION_CTE = (
    f"{MODELS_CTE}, champion AS (SELECT b FROM models WHERE model_name = 'champion')"
)

LOGIT = (
    "(b[1] + "
    + " + ".join(f"b[{i}] * {x}" for i, x in enumerate(PAYMENTS.features, 2))
    + ")"
)

# The logit with the feature named by ``var_name`` set to ``var_value``.
WHAT_IF_LOGIT = (
    "(b[1] + "
    + " + ".join(
        f"b[{i}] * if(var_name = '{x}', var_value, {x})"
        for i, x in enumerate(PAYMENTS.features, 2)
    )
    + ")"
)

PROB = "CASE WHEN logit > 700 THEN 1 ELSE exp(logit) / (1 + exp(logit)) END"

# Exclude NaN explicitly: the range predicate may be resolved from Parquet statistics, which
# ignore NaN.
LOGGED_SCORES_CTE = """logged_scores AS (
    SELECT DISTINCT scorer, txn_id,
        CASE WHEN NOT isnan(prob) AND prob BETWEEN 0 AND 1 THEN prob END AS prob
    FROM score_log
)"""

VERDICTS_CTE = """verdicts AS (
    SELECT txn_id, class AS verdict
    FROM label_reports
    WHERE class IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reported_at DESC, report_id DESC) = 1
)"""

# ``data_lines``: the non-blank lines after a header, with their ``fields`` and the file's
# ``header``. ``accepted``: the well-formed lines, with their parsed ``numbers``.
CSV_LINES_CTE = rf"""split_lines AS (
    SELECT *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        [regexp_replace(trim(f, ' '), '^"(.*)"$', '\1') FOR f IN string_split(line_text, ',')]
            AS fields
    FROM txn_csv_lines
),
headers AS (
    SELECT file_name, [lower(f) FOR f IN fields] AS header FROM split_lines WHERE is_header
),
data_lines AS (
    SELECT *, [
        f IN ('', 'NA') OR (
            regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND coalesce(isfinite(try_cast(f AS DOUBLE)), false)
        ) FOR f IN fields
    ] AS is_good
    FROM split_lines JOIN headers USING (file_name)
    WHERE NOT is_header AND trim(line_text, ' ') <> ''
),
accepted AS (
    SELECT file_name, line_no, [try_cast(f AS DOUBLE) FOR f IN fields] AS numbers
    FROM data_lines
    WHERE header = {COLUMN_NAMES} AND len(fields) = 31 AND list_bool_and(is_good)
)"""

# Aggregates over the output of ``rank_rows``.
AUC = "avg(tp / nullif(p, 0)) FILTER (class = 0)"
AVERAGE_PRECISION = "avg(tp / rank) FILTER (class = 1)"


def rank_rows(source: str, order_by: str, partition_by: str = "true") -> str:
    """Build a subquery adding ``rank``, cumulative ``tp`` and partition totals ``p`` and ``n``."""
    return f"""(
    SELECT *,
        row_number() OVER so_far AS rank,
        (sum(class) OVER so_far)::BIGINT AS tp,
        (sum(class) OVER (PARTITION BY {partition_by}))::BIGINT AS p,
        (sum(1 - class) OVER (PARTITION BY {partition_by}))::BIGINT AS n
    FROM {source}
    WINDOW so_far AS (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)
)"""


def unpivot_features(source: str, id_columns: str = "") -> str:
    """Build a subquery unpivoting features to ``var_name`` and ``value``, plus ``id_columns``."""
    return f"""(
    SELECT unnest({FEATURE_NAMES}) AS var_name, unnest([{FEATURE_LIST}]) AS value, {id_columns}
    FROM {source}
)"""
