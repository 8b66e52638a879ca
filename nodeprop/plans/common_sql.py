"""Shared DuckDB SQL fragments. Each input table is exposed as a view of the same name."""

IS_LABELLED = "coalesce(label BETWEEN 0 AND 22, false)"

GRAPH_CTES = """
cited AS (
    SELECT src, dst FROM citations
    WHERE src IN (SELECT node_idx FROM papers) AND dst IN (SELECT node_idx FROM papers)
),
loops AS (SELECT node_idx AS src, node_idx AS dst FROM papers),
two_way AS (SELECT src, dst FROM cited UNION SELECT dst, src FROM cited),
training AS (SELECT * FROM two_way UNION ALL SELECT * FROM loops),
degrees AS (
    SELECT node_idx,
        (SELECT count(*) FROM cited WHERE src = node_idx) AS out_deg,
        (SELECT count(*) FROM cited WHERE dst = node_idx) AS in_deg
    FROM papers
)"""


def is_usable_sql(column: str, width: int) -> str:
    finite_values = f"list_filter({column}, lambda element: isfinite(element))"
    return (
        f"coalesce(len({column}) = {width} AND len({finite_values}) = {width}, false)"
    )


def is_labelled_in_sql(*splits: str) -> str:
    quoted_splits = ", ".join(f"'{split}'" for split in splits)
    return f"({IS_LABELLED} AND coalesce(split IN ({quoted_splits}), false))"
