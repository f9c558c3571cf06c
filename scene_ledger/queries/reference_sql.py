"""DuckDB reference SQL that the tests use to verify query results.

The statements favor clarity over scalability and share no code with the Spark implementation. They
expect the input tables as views and may reference a shorthand or another statement as `$name`.
"""

from importlib import resources
from string import Template

_STEP_LINE = r"^Step ''(.+?)'' (succeeded in|skipped after|failed after) ([0-9]+\.[0-9]+) seconds\."

SHORTHANDS = {
    "tile": r"nullif(regexp_extract(uri_body, '(?s).*_T([0-9A-Z]{5})', 1), '')",
    "acquired": (
        r"try_strptime(regexp_extract(uri_body, '(?s).*MSIL1C_([0-9]{8}T[0-9]{6})', 1),"
        r" '%Y%m%dT%H%M%S')"
    ),
    "baseline": r"try_cast(regexp_extract(uri_body, '(?s).*_N([0-9]{4})_', 1) AS INTEGER)",
    "src_uri": r"'s3:' || regexp_replace(uri_body, '\.stac(_item)?\.json\z', '') || '.SAFE'",
    "source_path": "uri_scheme || ':' || replace(uri_body, '.stac.json', '.SAFE')",
    "product_name": r"regexp_replace(string_split(uri_body, '/')[-1], '\.stac\.json\z', '')",
    "label": """coalesce(
        replace(
            list_filter(string_split(source_path, '/'), lambda part: contains(part, 'MSIL1C_'))[-1],
            '.SAFE', ''),
        source_path)""",
    "power_on": """EXISTS (
        FROM global_settings WHERE variable_name = 'power' AND value = '"on"')""",
    "free_scenes": """(
        FROM work_location WHERE id NOT IN (SELECT src_product_id FROM process_executions))""",
    "spans": """(
        SELECT job_id, (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS seconds
        FROM job_log GROUP BY job_id)""",
    "step_lines": f"""(
        SELECT id AS log_id, job_id, ts,
               regexp_extract(message, '{_STEP_LINE}', 1) AS step,
               split_part(regexp_extract(message, '{_STEP_LINE}', 2), ' ', 1) AS outcome,
               try_cast(regexp_extract(message, '{_STEP_LINE}', 3) AS DOUBLE) AS seconds,
               regexp_replace(message, '{_STEP_LINE}', '') AS rest
        FROM job_log WHERE regexp_matches(message, '{_STEP_LINE}'))""",
    "cover_lines": r"""(
        SELECT line.id AS log_id, job_id, ts, message, src_product_id, uri_body,
               try_cast(regexp_extract(message, 'dc:[[:space:]]*([0-9.]+)%', 1) AS DOUBLE) AS dc,
               try_cast(regexp_extract(message, 'wc:[[:space:]]*([0-9.]+)%', 1) AS DOUBLE) AS wc,
               try_cast(regexp_extract(message, 'sc:[[:space:]]*([0-9.]+)%', 1) AS DOUBLE) AS sc,
               try_cast(regexp_extract(message, 'cc:[[:space:]]*([0-9.]+)%', 1) AS DOUBLE) AS cc
        FROM job_log line
        JOIN process_executions job ON job.id = line.job_id
        JOIN work_location scene ON scene.id = job.src_product_id)""",
    "registry": """(
        SELECT unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM (
            SELECT json_extract(value, '$[*]') AS entries
            FROM global_settings WHERE variable_name = 'processors'))""",
    "tile_boxes": """(
        WITH tiles AS (
            SELECT name, CASE WHEN json_valid(geometry) THEN geometry END AS shape
            FROM tile_grid WHERE name IS NOT NULL
            QUALIFY entry_no = max(entry_no) OVER (PARTITION BY name)
        ), numbers AS (
            SELECT name, node.key AS axis, try_cast(node.value AS DOUBLE) AS number
            FROM tiles, json_tree(shape) node
            WHERE contains(node.fullkey, '.coordinates[')
              AND regexp_full_match(
                  shape ->> 'type', '(Multi)?(Point|LineString|Polygon)|GeometryCollection')
        )
        SELECT name,
               min(number) FILTER (axis = '0') AS min_x, min(number) FILTER (axis = '1') AS min_y,
               max(number) FILTER (axis = '0') AS max_x, max(number) FILTER (axis = '1') AS max_y
        FROM tiles LEFT JOIN numbers USING (name) GROUP BY name)""",
}


def expand(statement: str) -> str:
    """Replace the shorthand placeholders in a statement with their SQL."""
    return Template(statement).safe_substitute(SHORTHANDS)


def reference_statements() -> dict[str, str]:
    """Load and expand the statements in the `sql` directory, keyed by query name."""
    statements = {
        file.name.removesuffix(".sql"): expand(file.read_text(encoding="utf-8"))
        for file in sorted((resources.files(__package__) / "sql").iterdir(), key=str)
    }
    subqueries = {name: f"({statement})" for name, statement in statements.items()}
    return {
        name: Template(sql).safe_substitute(subqueries)
        for name, sql in statements.items()
    }
