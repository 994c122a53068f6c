"""Builders for the SQL text of reference queries (DuckDB dialect).

Reference queries restate a job as flat SQL over the delivered tables, so tests can compare
the Spark plan with an independent formulation. These helpers only assemble text.
"""

from __future__ import annotations

from starmart import contracts as C


def mean_half_up(total: str, count: str, scale: int = 16) -> str:
    """Exact ``total / count`` rounded half up to ``scale`` places, in integer arithmetic."""
    unscaled = f"replace(CAST(CAST({total} AS DECIMAL(38,{scale})) AS VARCHAR), '.', '')::HUGEINT"
    step = "0." + "0" * (scale - 1) + "1"
    return (f"(CASE WHEN ({count}) > 0 THEN (sign({unscaled}) * ((2 * abs({unscaled}) + ({count})) "
            f"// (2 * ({count}))))::DECIMAL(38,0) * {step} END)::DECIMAL(38,{scale})")


def first_failing_rule() -> str:
    """CASE expression naming the first staging rule a delivered line breaks."""
    nulls = " OR ".join(f"{c} IS NULL" for c in C.ORDER_REQUIRED)
    longs = " OR ".join(f"length(rtrim({c}, ' ')) > {n}" for c, n in C.ORDER_TEXT_LIMITS.items())
    ranges = " OR ".join(f"abs({c}) >= {b}" for c, b in C.ORDER_MONEY_BOUNDS.items())
    return (f"CASE WHEN {nulls} THEN 'not_null' WHEN {longs} THEN 'text_length' "
            f"WHEN {ranges} THEN 'numeric_range' END")


def staging_columns() -> str:
    """Select list typing a valid delivered line to the staging schema."""
    out = []
    for c in C.ORDER_COLUMNS:
        if c in C.ORDER_TEXT_LIMITS:
            n = C.ORDER_TEXT_LIMITS[c]
            out.append(f"CASE WHEN length({c}) > {n} THEN substr({c}, 1, {n}) ELSE {c} END AS {c}")
        elif c in C.ORDER_MONEY_TYPES:
            t = C.ORDER_MONEY_TYPES[c]
            out.append(f"CAST({c} AS DECIMAL({t.precision},{t.scale})) AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


CONTENT_LIST = ", ".join(C.LINE_CONTENT)
STAGING_LIST = ", ".join(C.ORDER_COLUMNS)
