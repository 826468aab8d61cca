"""DuckDB SQL fragments shared by the jobs' reference queries."""

from collections.abc import Iterable, Sequence

from jamflow.ml.features import FEATURES, MODEL_COLUMNS
from jamflow.schemas import ATTRIBUTES, JAM_COLUMNS, JAM_TYPES, MISSING_MARKERS

POLYLINE_TYPE = "STRUCT(x DOUBLE, y DOUBLE)[]"
SIGHTING_COLUMNS = ("tiempo", *JAM_COLUMNS)

_TYPES = {key.lower(): data_type.simpleString() for key, data_type in JAM_TYPES.items()}
_TYPES |= dict.fromkeys(("x1", "y1", "x2", "y2"), "double")


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for every ``@`` in ``template`` and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def is_missing_marker(expr: str, markers: Sequence[str] = MISSING_MARKERS) -> str:
    """Build a predicate that checks whether a string is a missing-value marker."""
    return f"""{expr} IN ({expand_template("'@'", markers)})"""


def is_missing(column: str) -> str:
    """Build a predicate that checks a sighting column for null, NaN or a missing-value marker."""
    checks_by_type = {"string": is_missing_marker(column), "double": f"isnan({column})"}
    return f"({column} IS NULL OR {checks_by_type.get(_TYPES.get(column), 'false')})"


def is_json_object(expr: str) -> str:
    """Build a predicate that checks whether a string is a single valid JSON object."""
    return (
        f"CASE WHEN json_valid({expr}) THEN json_type({expr}) = 'OBJECT' ELSE false END"
    )


def readable_time(expr: str) -> str:
    """Build SQL that parses a string as a timestamp, yielding null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMP), NULL)"


def token(file_name: str) -> str:
    """Build SQL that extracts the timestamp token from a file name."""
    return f"substr({file_name}, 6, greatest(length({file_name}) - 10, 0))"


def parse_token_timestamp(expr: str) -> str:
    """Build SQL that parses a string's first 14 digits as a timestamp, yielding null if invalid."""
    digits = rf"regexp_extract(regexp_replace({expr}, '[^0-9]', '', 'g'), '^\d{{14}}')"
    return f"try_strptime({digits}, '%Y%m%d%H%M%S')"


def seconds_between(start: str, end: str) -> str:
    """Build SQL for the difference between two timestamps in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def parse_integer(expr: str) -> str:
    """Build SQL that parses a string as an integer (``3.0`` counts), yielding null if invalid."""
    decimal_expr = f"try_cast({expr} AS DECIMAL(38, 19))"
    return f"CASE WHEN {decimal_expr} = floor({decimal_expr}) THEN try_cast({decimal_expr} AS BIGINT) END"


def csv_records(markers: Sequence[str]) -> str:
    """Build a query that parses ``snapshot_csvs`` records into ``cells`` maps, omitting ``markers``."""
    return rf"""
    WITH records AS (
        SELECT file_name, unnest(records) AS record, generate_subscripts(records, 1) - 2 AS pos
        FROM (SELECT *, regexp_extract_all(file_text, '("[^"]*"|[^"\r\n])+') AS records
              FROM snapshot_csvs)),
    split AS (
        SELECT file_name, pos,
               [CASE WHEN c[1] = '"' THEN replace(c[2:-2], '""', '"') ELSE c END
                FOR c IN regexp_extract_all(record || ',', '(("[^"]*")+|[^,"]*),', 1)] AS texts
        FROM records)
    SELECT file_name, r.pos, map_from_entries(
               [e FOR e IN list_zip(h.texts, r.texts) IF NOT {is_missing_marker("e[2]", markers)}]) AS cells
    FROM split r JOIN split h USING (file_name) WHERE r.pos >= 0 AND h.pos = -1
    """


def jam_fields(keys: Iterable[str]) -> str:
    """Build a select list that extracts typed, lowercase columns from the JSON object ``jam``."""
    types = {**_TYPES, "line": POLYLINE_TYPE}
    return ", ".join(
        (
            f"(jam ->> '{key}') AS {key.lower()}"
            if types[key.lower()] == "string"
            else f"(jam -> '{key}')::{types[key.lower()]} AS {key.lower()}"
        )
        for key in keys
    )


def lifetimes(source: str, payload: str, tie_breakers: str, keys: str = "uuid") -> str:
    """Build a query that aggregates sightings into lifetimes; requires ``tiempo`` and ``line``."""
    return f"""
    SELECT {keys}, {payload}, min(tiempo) OVER jam AS tiempo_min,
           max(tiempo) OVER jam AS tiempo_max, {ENDPOINTS}
    FROM {source} WHERE uuid IS NOT NULL
    WINDOW jam AS (PARTITION BY {keys})
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY tiempo NULLS LAST, {tie_breakers}) = 1
    """


def unnest_jams(source: str, json_col: str) -> str:
    """Build a query that unnests the objects in a JSON ``jams`` array as ``jam`` and ``pos``."""
    return f"""
    SELECT * FROM (
        SELECT * EXCLUDE (jams), unnest(jams) AS jam, (generate_subscripts(jams, 1) - 1)::INT AS pos
        FROM (SELECT * EXCLUDE ({json_col}), json_extract({json_col}, '$.jams[*]') AS jams FROM {source}))
    WHERE json_type(jam) = 'OBJECT'
    """


def score_rows(source: str, networks: str) -> str:
    """Build a query that scores each feature row with each network, identified by ``model_id``."""
    return f"""
    WITH units AS MATERIALIZED (
        SELECT model_id, means, variances,
               [[list_append([w[j] FOR w IN l.weights], l.bias[j])
                 FOR j IN range(1, len(l.bias) + 1)] FOR l IN layers] AS units
        FROM {networks}),
    inputs AS MATERIALIZED (
        SELECT s.*, model_id, list_append(list_transform([{", ".join(FEATURES)}],
                   lambda v, i: (v - means[i]) / greatest(sqrt(variances[i]), 1e-7)), 1) AS signal
        FROM {source} s, units),
    weights AS MATERIALIZED (
        SELECT model_id, depth, unnest(layer) AS unit, generate_subscripts(layer, 1) AS place
        FROM (SELECT model_id, unnest(units) AS layer, generate_subscripts(units, 1) AS depth
              FROM units)),
    first_layer AS ({_relu_layer("inputs", 1)}),
    second_layer AS ({_relu_layer("first_layer", 2)})
    SELECT i.* EXCLUDE (signal), list_dot_product(h.signal, unit) AS predicted_seconds
    FROM inputs i JOIN second_layer h USING (uuid, model_id) JOIN weights USING (model_id)
    WHERE depth = 3
    """


def _relu_layer(source: str, depth: int) -> str:
    return f"""
    SELECT uuid, model_id,
           list(greatest(list_dot_product(signal, unit), 0) ORDER BY place) || [1] AS signal
    FROM {source} JOIN weights USING (model_id) WHERE depth = {depth} GROUP BY ALL
    """


ENDPOINTS = "line[1].x AS x1, line[1].y AS y1, line[-1].x AS x2, line[-1].y AS y2"
ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)
DURATION = seconds_between("tiempo_min", "tiempo_max")
IN_TREE = "(len(string_split(file_path, '/')) = 3 AND ends_with(file_path, '.json'))"
LATEST_NETWORK = "(SELECT * FROM saved_networks ORDER BY model_id DESC LIMIT 1)"
DISTINCT_SIGHTINGS = "(SELECT DISTINCT ON (snapshot_id, pos) * FROM jam_sightings)"
DISTINCT_SNAPSHOTS = "(SELECT DISTINCT ON (snapshot_id) * FROM feed_snapshots)"

# Files in the monthly directories that contain a single JSON snapshot.
DOCUMENTS = f"""(
    WITH taken AS MATERIALIZED (
        SELECT *, string_split(file_path, '/')[-1] AS file_name FROM archive_files
        WHERE {IN_TREE} AND strlen(file_text) >= 50 AND {is_json_object("file_text")})
    SELECT * FROM taken)"""

# Non-blank lines from files that meet the minimum size, with a flag marking valid snapshots.
FILE_LINES = rf"""(
    SELECT *, {is_json_object("text")} AS is_snapshot FROM (
        SELECT file_path, modified_at, unnest(parts) AS text,
               generate_subscripts(parts, 1) AS line_number
        FROM (SELECT *, string_split(file_text, chr(10)) AS parts FROM archive_files
              WHERE strlen(file_text) >= 50))
    WHERE regexp_matches(text, '\S'))"""

# Lines from files that contain no malformed records.
SNAPSHOT_LINES = f"""(
    WITH sound AS MATERIALIZED (
        SELECT * FROM {FILE_LINES} QUALIFY bool_and(is_snapshot) OVER (PARTITION BY file_path))
    SELECT *, {readable_time("(text ->> '/tiempo ')")} AS tiempo FROM sound)"""

LINE_JAMS = f"({unnest_jams(SNAPSHOT_LINES, 'text')})"

# One row per jam in each deduplicated feed snapshot, with its fields flattened into columns.
FEED_JAMS = f"""(
    SELECT * EXCLUDE (jam), jam.* FROM (
        SELECT snapshot_id, file_name, loaded_at, {token("file_name")} AS time,
               {readable_time("tiempo")} AS tiempo,
               unnest(jams) AS jam, (generate_subscripts(jams, 1) - 1)::INT AS pos
        FROM {DISTINCT_SNAPSHOTS}))"""

# Lifetimes with complete features. tiempo_min is in epoch seconds; began keeps the timestamp.
FEATURE_ROWS = f"""(
    SELECT * FROM (
        SELECT uuid, city, endnode, tiempo_min AS began, tiempo_max AS ended,
               {expand_template("@::DOUBLE AS @", [name for name in FEATURES if name != "tiempo_min"])},
               {DURATION} AS duracion, epoch_us(tiempo_min) / 1e6 AS tiempo_min
        FROM stored_lifetimes)
    WHERE {expand_template("isfinite(@)", FEATURES, " AND ")})"""

LABELED_EXAMPLES = f"(SELECT uuid, {', '.join(MODEL_COLUMNS)} FROM {FEATURE_ROWS} WHERE duracion IS NOT NULL)"

# Labeled examples unpivoted to long format: uuid, variable and value.
UNPIVOTED_VALUES = f"(UNPIVOT {LABELED_EXAMPLES} ON {', '.join(MODEL_COLUMNS)} INTO NAME variable VALUE value)"
