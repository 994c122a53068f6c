"""Parse delivered CSV order files, held as one row per physical line, with the staging schema.

Spark's CSV parser (``from_csv``, explicit all-text schema, doubled quotes as escapes) reads
each line; one regular expression confirms the line is exactly 21 well-formed fields. A
line parses when that holds, the integer and date fields have their declared form and the
money fields are plain decimals. No Python runs per row. Parsed rows then meet the staging contract, as delivered order
lines do. Every header, empty line and exact repeat of a ``(file_name, line_no)`` row is
dropped; every other line is accepted once or quarantined with a reason.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import contracts as C
from starmart.functions import sql as S
from starmart.operators.staging import narrow_to_staging, tag_order_rules
from starmart.sources.storage import stored

# One field after its comma: double-quoted (two quotes stand for one) or bare. Possessive
# quantifiers keep the match of a very long field from going deeper with every character.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_FIRST_PATTERN = r"^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

FIELD_COUNT = len(C.ORDER_COLUMNS)
INTEGER_FIELDS = {"row_id": T.LongType(), "quantity": T.IntegerType()}
DATE_FIELDS = ["order_date", "ship_date"]
DECIMAL_FIELDS = ["sales", "discount", "profit"]


@dataclass
class ParsedFeed:
    rows: DataFrame
    quarantine: DataFrame


def _well_typed(name: str, text: Column) -> Column:
    """NULL or a value of the field's declared form."""
    if name in INTEGER_FIELDS:
        ok = text.rlike(INTEGER_PATTERN) & text.try_cast(INTEGER_FIELDS[name]).isNotNull()
    elif name in DATE_FIELDS:
        ok = text.rlike(DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    elif name in DECIMAL_FIELDS:
        ok = text.rlike(DECIMAL_PATTERN)
    else:
        return F.lit(True)
    return text.isNull() | ok


def _typed(name: str, text: Column) -> Column:
    if name in INTEGER_FIELDS:
        return text.try_cast(INTEGER_FIELDS[name])
    if name in DATE_FIELDS:
        return F.try_to_date(text, "yyyy-MM-dd")
    if name in DECIMAL_FIELDS:
        # Wide enough that a value out of range reaches the range rule.
        return text.try_cast(T.DecimalType(38, 16))
    return text


ALL_TEXT = ", ".join(f"_f{i} string" for i in range(FIELD_COUNT))
CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "mode": "PERMISSIVE"}


def split_lines(feed: DataFrame, repeats: bool = False) -> DataFrame:
    """Body lines once each, or as often as they occur with ``repeats``: ``_f0`` .. ``_f20`` (unquoted, NULL for empty) and ``_shape_ok``.

    Spark's CSV parser reads each line against an explicit all-text schema; one regular
    expression confirms the line is exactly 21 well-formed fields, which the lenient
    parser does not enforce. Repeated ``(file_name, line_no)`` rows are dropped after
    parsing, keeping the parsed struct as one column, so later expressions read its fields
    instead of re-running the parser for every reference.
    """
    body = feed.where((F.col("line_no") > 1) & (F.col("line_text") != ""))
    pattern = F.lit(FIELD_PATTERN)
    line = F.concat(F.lit(","), F.col("line_text"))
    pieces = F.regexp_extract_all(line, pattern, 0)
    shape_ok = (F.array_join(pieces, "") == line) & (F.size(pieces) == FIELD_COUNT)
    parsed = (body.select("file_name", "line_no", shape_ok.alias("_shape_ok"),
                          F.from_csv(F.col("line_text"), ALL_TEXT, CSV_OPTIONS).alias("_r")))
    if not repeats:
        parsed = parsed.dropDuplicates(["file_name", "line_no"])
    return parsed.select("file_name", "line_no", "_shape_ok",
                         *[F.when(F.col(f"_r._f{i}") != "", F.col(f"_r._f{i}")).alias(f"_f{i}")
                           for i in range(FIELD_COUNT)])


def parse_feed(feed: DataFrame, repair: Callable[[DataFrame], DataFrame] | None = None) -> ParsedFeed:
    """Typed rows of parsable lines and a quarantine of the others (reason ``parse``).

    The typed, flagged lines are written once: both outputs are filters of
    them, and the staging rules that follow read plain columns. ``repair`` may mend the
    split lines before they are typed.
    """
    split = (repair or (lambda lines: lines))(split_lines(feed))
    texts = {c: F.col(f"_f{i}") for i, c in enumerate(C.ORDER_COLUMNS)}
    typed_ok = F.lit(True)
    for c, t in texts.items():
        typed_ok = typed_ok & _well_typed(c, t)
    parses = F.col("_shape_ok") & F.coalesce(typed_ok, F.lit(False))
    tagged = stored(split.select(
        "file_name", "line_no", parses.alias("_parses"),
        *[_typed(c, texts[c]).alias(c) for c in C.ORDER_COLUMNS]), "parsed-lines")
    rows = tagged.where("_parses").select(*C.ORDER_COLUMNS, "file_name", "line_no")
    quarantine = tagged.where(~F.col("_parses")).select(
        "file_name", "line_no", F.lit("parse").alias("reason"))
    return ParsedFeed(rows, quarantine)


def with_dates_year_first(split: DataFrame) -> DataFrame:
    """Split lines whose date fields written ``DD.MM.YYYY`` are turned into ``YYYY-MM-DD``."""
    fields = {f"_f{C.ORDER_COLUMNS.index(c)}" for c in DATE_FIELDS}
    return split.select(*[F.when(F.col(c).rlike(DAY_FIRST_PATTERN),
                                 F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2)))
                          .otherwise(F.col(c)).alias(c) if c in fields else F.col(c) for c in split.columns])


def recover_day_first(feed: DataFrame, quarantine: DataFrame, accepted: DataFrame) -> ParsedFeed:
    """Rows of quarantined lines whose only fault is a date written day first, and what stays.

    ``accepted`` has the ``row_id`` of all rows loaded so far; a line with one of them is not recovered. Of
    several lines with one new ``row_id`` the first by file and line is.
    """
    lines = feed.join(quarantine.select("file_name", "line_no"), ["file_name", "line_no"], "left_semi")
    found = stage_feed(lines.select(*feed.columns), repair=with_dates_year_first).rows
    rows = stored(found.join(accepted.select("row_id"), "row_id", "left_anti").select(*found.columns), "recovered-lines")
    return ParsedFeed(rows, quarantine.join(rows.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti"))


def stage_feed(feed: DataFrame, repair: Callable[[DataFrame], DataFrame] | None = None) -> ParsedFeed:
    """Parsed, validated rows of ``stg.orders`` from CSV lines, one per accepted ``row_id``.

    A ``row_id`` accepted on several lines is kept on its first line by file name, then
    line number; later lines go to the quarantine with reason ``duplicate_row``. The first
    line per id is found with a grouped minimum (partial aggregation), not a window.
    """
    parsed = parse_feed(feed, repair)
    tagged = tag_order_rules(parsed.rows)
    valid = narrow_to_staging(tagged, ["file_name", "line_no"])
    first = (valid.groupBy("row_id")
             .agg(F.min(F.struct("file_name", "line_no")).alias("_first")))
    ranked = valid.join(first, "row_id").withColumn(
        "_is_first", (F.col("_first.file_name") == F.col("file_name"))
        & (F.col("_first.line_no") == F.col("line_no")))
    cols = [c for c in C.ORDER_COLUMNS] + ["file_name", "line_no"]
    rows = ranked.where("_is_first").select(*cols)
    invalid = tagged.where(F.col("_rule").isNotNull()).select(
        "file_name", "line_no", F.col("_rule").alias("reason"))
    repeats = ranked.where(~F.col("_is_first")).select(
        "file_name", "line_no", F.lit("duplicate_row").alias("reason"))
    return ParsedFeed(rows, parsed.quarantine.unionByName(invalid).unionByName(repeats))


def _sql_field_check(i: int, name: str) -> str:
    f = f"raw_fields[{i + 1}]"
    if name in INTEGER_FIELDS:
        t = "BIGINT" if name == "row_id" else "INTEGER"
        return f"({f} IS NULL OR (regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS {t}) IS NOT NULL))"
    if name in DATE_FIELDS:
        return (f"({f} IS NULL OR (regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND TRY_CAST({f} AS DATE) IS NOT NULL))")
    if name in DECIMAL_FIELDS:
        return f"({f} IS NULL OR regexp_full_match({f}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))"
    return "true"


def _sql_field_value(i: int, name: str) -> str:
    f = f"raw_fields[{i + 1}]"
    if name in INTEGER_FIELDS:
        return f"TRY_CAST({f} AS {'BIGINT' if name == 'row_id' else 'INTEGER'}) AS {name}"
    if name in DATE_FIELDS:
        return f"TRY_CAST({f} AS DATE) AS {name}"
    if name in DECIMAL_FIELDS:
        return f"TRY_CAST({f} AS DECIMAL(38,16)) AS {name}"
    return f"{f} AS {name}"


_PATTERN_SQL = ',("(?:[^"]|"")*"|[^,"]*)'


def csv_staging_ctes(prefix: str = "", field: str = "f") -> str:
    """Common table expressions ending in ``<prefix>accepted``: the accepted CSV rows.

    ``field`` may mend the text ``f`` of a field.
    """
    p = prefix
    return f"""{p}body AS (
  SELECT DISTINCT file_name, line_no, line_text FROM order_feed_csv WHERE line_no > 1 AND line_text <> ''),
{p}split AS (
  SELECT file_name, line_no, line_text,
         regexp_extract_all(',' || line_text, '{_PATTERN_SQL}', 0) AS pieces,
         list_transform(list_transform(regexp_extract_all(',' || line_text, '{_PATTERN_SQL}', 1),
                        lambda f: nullif(CASE WHEN starts_with(f, '"')
                                         THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, '')),
                        lambda f, i: {field}) AS raw_fields
  FROM {p}body),
{p}parsed AS (
  SELECT file_name, line_no, {", ".join(_sql_field_value(i, c) for i, c in enumerate(C.ORDER_COLUMNS))}
  FROM {p}split
  WHERE array_to_string(pieces, '') = ',' || line_text AND len(raw_fields) = {FIELD_COUNT}
    AND {" AND ".join(_sql_field_check(i, c) for i, c in enumerate(C.ORDER_COLUMNS))}),
{p}tagged AS (SELECT *, {S.first_failing_rule()} AS rule FROM {p}parsed),
{p}valid AS (SELECT {S.staging_columns()}, file_name, line_no FROM {p}tagged WHERE rule IS NULL),
{p}accepted AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY file_name, line_no) AS rn FROM {p}valid)
  WHERE rn = 1)"""


# Reference SQL (DuckDB): accepted rows of the delivered CSV files.
STAGE_ORDERS_CSV_SQL = "WITH " + csv_staging_ctes() + "\nSELECT * FROM accepted"

_YEAR_FIRST_SQL = (r"CASE WHEN i IN (3, 4) AND regexp_full_match(f, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') "
                   "THEN f[7:10] || '-' || f[4:5] || '-' || f[1:2] ELSE f END")

# Reference SQL (DuckDB): rows that are accepted only once dates may be written day first.
RECOVER_CSV_REJECTS_SQL = (
    "WITH " + csv_staging_ctes() + ",\n" + csv_staging_ctes("both_", _YEAR_FIRST_SQL).replace(
        "FROM both_valid)", "FROM both_valid WHERE row_id NOT IN (SELECT row_id FROM accepted))")
    + "\nSELECT * FROM both_accepted")
