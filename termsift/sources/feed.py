"""The raw JSON Lines review feed: parsing, validation, strict extraction and ids.

The feed arrives as lines ``(file_name, line_no, landed_at, line)``.  A line
*parses* when, trimmed of white space, it is exactly one JSON object.  Fields
are taken by key and typed strictly: a value of the wrong JSON type becomes
null rather than being coerced (``"5 stars"`` is not a rating, ``"5"`` is
not a number).

Parsing runs in the JVM with Spark's variant type.  ``try_parse_json`` stops
after the first complete value, so each line is parsed wrapped as
``[<line>,0]``: the line is one object exactly when the result is a
two-element array whose first element is an object and whose last is the
sentinel 0.  Trailing junk makes the wrapped text invalid, and a second
value shows up as a third element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import UNICODE_SPACE
from termsift.operators.ordering import running_sums

# (JSON key, column name, JSON type accepted)
FEED_FIELDS = [
    ("reviewerID", "reviewer_id", "string"),
    ("asin", "product_id", "string"),
    ("reviewerName", "reviewer_name", "string"),
    ("helpful", "helpful", "integer_list"),
    ("reviewText", "review_text", "string"),
    ("overall", "overall", "number"),
    ("summary", "summary", "string"),
    ("unixReviewTime", "unix_review_time", "integer"),
    ("reviewTime", "review_time", "string"),
    ("category", "category", "string"),
]
FIELD_COLUMNS = [c for _, c, _ in FEED_FIELDS]
LINE_KEY = ["file_name", "line_no"]
DELIVERY_ORDER = ["landed_at", "file_name", "line_no"]

_TRIM = "^[" + UNICODE_SPACE + "]+|[" + UNICODE_SPACE + "]+$"
_V = "_v"  # parsed variant column


def _raw(key: str) -> Column:
    return F.expr(f"variant_get({_V}, '$[0].{key}')")


def _kind(key: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get({_V}, '$[0].{key}'))")


def _typed(key: str, kind: str) -> Column:
    k = _kind(key)
    if kind == "string":
        return F.when(k == "STRING", F.expr(f"variant_get({_V}, '$[0].{key}', 'string')"))
    if kind == "number":
        ok = k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
        return F.when(ok, F.expr(f"variant_get({_V}, '$[0].{key}', 'double')"))
    if kind == "integer":
        return F.when(k == "BIGINT", F.expr(f"variant_get({_V}, '$[0].{key}', 'bigint')"))
    if kind == "integer_list":
        return F.when(k.isin("ARRAY<BIGINT>", "ARRAY<VOID>"),
                      F.expr(f"variant_get({_V}, '$[0].{key}', 'array<bigint>')"))
    raise ValueError(kind)


def _present_non_null(key: str) -> Column:
    raw = _raw(key)
    return raw.isNotNull() & ~F.expr(f"is_variant_null(variant_get({_V}, '$[0].{key}'))")


def _stage(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines with ``blank``, ``malformed`` and the parsed variant ``_v``."""
    # An object may give a key twice; the last value counts.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    stripped = F.regexp_replace(F.col(line_col), _TRIM, "")
    staged = lines.select(
        "*",
        (stripped == "").alias("blank"),
        F.try_parse_json(F.concat(F.lit("["), stripped, F.lit(",0]"))).alias(_V),
        stripped.startswith("{").alias("_obj"),
    )
    parsed = (F.col("_obj") & F.col(_V).isNotNull()
              & F.expr(f"schema_of_variant(variant_get({_V}, '$[1]')) = 'BIGINT'")
              & F.expr(f"variant_get({_V}, '$[2]') IS NULL"))
    return staged.withColumn("malformed", ~F.col("blank") & ~parsed.eqNullSafe(True)).drop("_obj")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``blank``, ``malformed``, the typed fields and ``bad_type`` to each line.

    ``bad_type`` marks a present, non-null ``overall`` or ``unixReviewTime``
    of the wrong type; ``malformed`` lines have every field null.
    """
    staged = _stage(lines, line_col)
    ok = ~F.col("blank") & ~F.col("malformed")
    fields = [F.when(ok, _typed(key, kind)).alias(col) for key, col, kind in FEED_FIELDS]
    bad_type = ok & (
        (_present_non_null("overall") & _typed("overall", "number").isNull())
        | (_present_non_null("unixReviewTime") & _typed("unixReviewTime", "integer").isNull()))
    return staged.select(*lines.columns, "blank", "malformed", *fields, bad_type.alias("bad_type"))


def feed_scan(lines: DataFrame) -> DataFrame:
    """Typed rows for every non-blank line; unparseable lines are kept, flagged ``malformed``."""
    parsed = parse_lines(lines).where(~F.col("blank"))
    return parsed.select("file_name", "line_no", "landed_at", *FIELD_COLUMNS, "malformed")


STATUSES = ["blank", "malformed", "missing_key", "missing_text", "missing_category", "bad_type", "ok"]


def with_status(parsed: DataFrame) -> DataFrame:
    """The first rule a parsed line breaks, or ``ok``."""
    key_missing = (F.col("reviewer_id").isNull() | (F.col("reviewer_id") == "")
                   | F.col("product_id").isNull() | (F.col("product_id") == ""))
    status = (F.when(F.col("blank"), "blank")
              .when(F.col("malformed"), "malformed")
              .when(key_missing, "missing_key")
              .when(F.col("review_text").isNull(), "missing_text")
              .when(F.col("category").isNull(), "missing_category")
              .when(F.col("bad_type"), "bad_type")
              .otherwise("ok"))
    return parsed.withColumn("status", status)


def validate_feed(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and status."""
    return with_status(parse_lines(lines))


def accepted_rows(validated: DataFrame) -> DataFrame:
    """The ``ok`` lines as typed rows."""
    return validated.where(F.col("status") == "ok").select(
        "file_name", "line_no", "landed_at", *FIELD_COLUMNS, "malformed")


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Every other line, raw, with its status."""
    return validated.where(F.col("status") != "ok").select("file_name", "line_no", "landed_at", "line", "status")


def assign_doc_ids(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Dense ids 0..n-1 in delivery order (landed_at, file_name, line_no), for every line.

    The lines are numbered in ranges of that order, so many tasks share even a single huge file.
    """
    numbered = running_sums(lines.select(*DELIVERY_ORDER), [F.col(c) for c in DELIVERY_ORDER], {"doc_id": F.lit(1)},
                            partitions=partitions)
    return numbered.select(*LINE_KEY, (F.col("doc_id") - 1).alias("doc_id"))


def strict_fields(lines: DataFrame, name: Column, keep=()) -> DataFrame:
    """``keep``, ``category`` and ``text`` of every line, failing the job on any bad line, which ``name`` identifies.

    An absent key gives ``""``, JSON null gives null.  A blank or unparseable
    line, or a ``reviewText``/``category`` that is neither a string nor null,
    raises an error.  The check is a filter, so it runs even when a consumer
    reads no column.
    """
    staged = _stage(lines)

    def value(key: str) -> Column:
        kind = _kind(key)
        string = F.expr(f"variant_get({_V}, '$[0].{key}', 'string')")
        return F.when(_raw(key).isNull(), F.lit("")).when(kind == "STRING", string)

    def wrong_type(key: str) -> Column:
        return _present_non_null(key) & (_kind(key) != "STRING")

    bad = F.col("blank") | F.col("malformed") | wrong_type("reviewText") | wrong_type("category")
    guarded = staged.where(F.when(bad, F.raise_error(F.concat(F.lit("bad feed line "), name))).otherwise(F.lit(True)))
    return guarded.select(*keep, value("category").alias("category"), value("reviewText").alias("text"))


def parse_feed_strict(lines: DataFrame) -> DataFrame:
    """``(doc_id, category, text)`` for every line in delivery order, by the rules of ``strict_fields``."""
    name = F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
    out = strict_fields(lines, name, LINE_KEY)
    return out.join(assign_doc_ids(lines), LINE_KEY).select("doc_id", "category", "text")


def latest_per_key(rows: DataFrame, key=("reviewer_id", "product_id"), order=DELIVERY_ORDER) -> DataFrame:
    """One row per key: the latest delivery (landed_at, then file_name, then line_no).

    ``max_by`` aggregates partially on the map side, so a hot key costs one
    row per map task in the shuffle.
    """
    others = [c for c in rows.columns if c not in key]
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_w"))
    return best.select(*key, *[F.col("_w")[c].alias(c) for c in others])
