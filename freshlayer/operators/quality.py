"""Delivery gates and quarantines, over staged rows and over parsed delivery files.

Gates are all-or-nothing per delivery and run in a fixed order: UTF-8, dialect,
columns, emptiness, then key completeness.  Each gate is an aggregate per delivery
(one shuffle on the delivery name, with partial aggregation), never a loop over
deliveries on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshlayer.functions.numbers import bad_value
from freshlayer.functions.text import delivery_day, null_if_token
from freshlayer.spec import (
    KEY,
    RAW_COLUMNS,
    SOURCE_COLUMNS,
    TOLERATED_EXTRA_COLUMNS,
    TYPED_COLUMNS,
)

LOAD_HOUR = 5


# ---------------------------------------------------------------- staged rows
def normalize_tokens(staged: DataFrame, columns=SOURCE_COLUMNS) -> DataFrame:
    """Missing-value tokens become NULL in ``columns``; every other column is kept."""
    return staged.withColumns({c: null_if_token(c) for c in columns})


def delivery_load_times(staged: DataFrame) -> DataFrame:
    """``delivery, fecha_copia``: delivery ``i`` (0-based, name order) loads at
    05:00:00 UTC on the date in its name plus ``i`` seconds.

    The rank runs over the distinct delivery names only -- one row per delivery --
    so the single ordered window it needs holds one row per file, not per row.
    """
    names = staged.select("delivery").distinct()
    rank = F.row_number().over(Window.orderBy("delivery")) - 1
    start = F.unix_seconds(F.to_timestamp(delivery_day("delivery"))) + LOAD_HOUR * 3600
    return names.select("delivery", F.timestamp_seconds(start + rank).alias("fecha_copia"))


def stamp_load_times(staged: DataFrame) -> DataFrame:
    """Every staged row with its delivery's load time as ``fecha_copia``."""
    times = delivery_load_times(staged)
    return staged.drop("fecha_copia").join(times, "delivery")


def key_completeness(normalized: DataFrame, key=KEY, group: str = "delivery") -> DataFrame:
    """Per delivery: rows whose key parts are NULL or empty, and the verdict."""
    bad = {k: F.col(k).isNull() | (F.col(k) == "") for k in key}
    out = normalized.groupBy(group).agg(
        *[F.count_if(bad[k]).alias(f"bad_{k}") for k in key]
    )
    first = F.when(F.col(f"bad_{key[0]}") > 0, F.lit(key[0]))
    for k in key[1:]:
        first = first.when(F.col(f"bad_{k}") > 0, F.lit(k))
    return out.withColumns({
        "passed": reduce(lambda a, b: a & b, [F.col(f"bad_{k}") == 0 for k in key]),
        "failed_on": first,
    })


def number_failures(normalized: DataFrame, id_cols=("delivery", "line_no")) -> DataFrame:
    """One row per staged row and failing number column, with the offending text."""
    per_col = [
        F.when(bad_value(c, t), F.struct(F.lit(c).alias("column"), F.col(c).alias("value")))
        for c, t in TYPED_COLUMNS.items()
    ]
    return (
        normalized.select(*id_cols, F.explode(F.filter(F.array(*per_col), lambda x: x.isNotNull())).alias("f"))
        .select(*id_cols, "f.column", "f.value")
    )


def has_number_failure() -> Column:
    """True where a row's ``pos`` or ``qual`` text fails the number check."""
    return reduce(lambda a, b: a | b, [bad_value(c, t) for c, t in TYPED_COLUMNS.items()])


def delivery_row_counts(normalized: DataFrame, key=KEY) -> DataFrame:
    """Per delivery: rows, distinct keys, repeated lines and keys that tie on load time.

    Three aggregations, each on the previous one's output: distinct full rows with
    their multiplicity, then per key, then per delivery.
    """
    full = normalized.groupBy("delivery", *SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = full.groupBy("delivery", *key).agg(
        F.sum("n").alias("rows_k"), F.count(F.lit(1)).alias("distinct_k")
    )
    return per_key.groupBy("delivery").agg(
        F.sum("rows_k").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        (F.sum("rows_k") - F.sum("distinct_k")).cast("bigint").alias("repeated_lines"),
        F.count_if(F.col("rows_k") >= 2).alias("tied_keys"),
    )


def delivery_verdicts(normalized: DataFrame, key=KEY) -> DataFrame:
    """Per delivery: rows, accepted, and the first failing reason ('key', then 'number')."""
    bad_key = reduce(lambda a, b: a | b, [F.col(k).isNull() | (F.col(k) == "") for k in key])
    out = normalized.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_key).alias("bad_keys"),
        F.count_if(has_number_failure()).alias("bad_numbers"),
    )
    reason = F.when(F.col("bad_keys") > 0, "key").when(F.col("bad_numbers") > 0, "number")
    return out.select("delivery", "rows", reason.isNull().alias("accepted"), reason.alias("reason"))


def as_raw_rows(normalized: DataFrame, load_time: Column, *more: str) -> DataFrame:
    """Staged rows in RAW's layout with ``fecha_copia`` set to ``load_time``, and columns ``more``."""
    return normalized.withColumn("fecha_copia", load_time).select(*RAW_COLUMNS, *more)


# -------------------------------------------------------------- parsed files
EXPECTED = list(SOURCE_COLUMNS)
ALLOWED = EXPECTED + list(TOLERATED_EXTRA_COLUMNS)


def _lowered_header() -> Column:
    return F.transform(F.col("header"), lambda h: F.lower(h))


def missing_columns(header: Column) -> Column:
    """Expected column names absent from a lower-cased header, sorted."""
    return F.array_sort(F.array_except(F.array(*[F.lit(c) for c in EXPECTED]), header))


def extra_columns(header: Column) -> Column:
    """Header names that are neither expected nor tolerated, sorted."""
    return F.array_sort(F.array_except(header, F.array(*[F.lit(c) for c in ALLOWED])))


def repeated_names(header: Column) -> Column:
    """Distinct names occurring more than once in an array of header names."""
    return F.filter(
        F.array_distinct(header), lambda n: F.size(F.filter(header, lambda m: m == n)) > 1
    )


def file_rows(parsed: DataFrame) -> DataFrame:
    """The one summary row per parsed file, with its header lower-cased as ``lowered``."""
    return parsed.where(F.col("kind") == "file").withColumn("lowered", _lowered_header())


def utf8_report(parsed: DataFrame) -> DataFrame:
    """Per file: valid UTF-8 (after an optional BOM) and the first invalid byte offset."""
    return file_rows(parsed).select("path", F.col("valid_utf8").alias("valid"), "first_bad")


def header_names(parsed: DataFrame) -> DataFrame:
    """One row per header field: 1-based position, name as written, lower-cased name."""
    files = file_rows(parsed).where(F.col("header").isNotNull())
    return files.select("path", F.posexplode("header").alias("pos", "name")).select(
        "path", (F.col("pos") + 1).cast("int").alias("position"), "name",
        F.lower("name").alias("bound"),
    )


def required_columns(parsed: DataFrame) -> DataFrame:
    """Per file with a readable header: missing and unexpected column names."""
    files = file_rows(parsed).where(F.col("header").isNotNull())
    return files.select(
        "path",
        missing_columns(F.col("lowered")).alias("missing"),
        extra_columns(F.col("lowered")).alias("extra"),
    ).withColumn("passed", (F.size("missing") == 0) & (F.size("extra") == 0))


def non_empty(parsed: DataFrame) -> DataFrame:
    """Per file: data records after the header (0 for a zero-byte file)."""
    return file_rows(parsed).select(
        "path", F.col("data_rows"), (F.col("data_rows") > 0).alias("passed")
    )


def dialect_problems(parsed: DataFrame) -> DataFrame:
    """Malformed records of valid UTF-8 files: wrong field counts, repeated header
    names and whitespace-only lines.

    Every parsed row turns into its own list of problems, which is exploded, so
    the files are parsed once.
    """
    def problem(kind, record_no, fields):
        return F.struct(
            F.lit(kind).alias("kind") if isinstance(kind, str) else kind.alias("kind"),
            record_no.cast("bigint").alias("record_no"),
            fields.cast("int").alias("fields"),
        )

    kind = F.col("kind")
    width_problem = problem(
        F.when(F.col("n_fields") < F.col("width"), "short_record").otherwise("long_record"),
        F.col("record_no"), F.col("n_fields"),
    )
    repeats = F.transform(
        repeated_names(_lowered_header()),
        lambda _: problem("repeated_header", F.lit(0), F.lit(None)),
    )
    problems = (
        F.when((kind == "record") & (F.col("n_fields") != F.col("width")), F.array(width_problem))
        .when(kind == "blank", F.array(problem("blank_line", F.col("record_no"), F.lit(None))))
        .when((kind == "file") & F.col("valid_utf8") & F.col("header").isNotNull(), repeats)
    )
    return parsed.select("path", F.explode(problems).alias("p")).select(
        "path", "p.kind", "p.record_no", "p.fields"
    )


def _bad_key_record() -> Column:
    """True where a parsed record's key part is missing, empty or a missing-value token."""
    parts = [F.get(F.col("bound"), SOURCE_COLUMNS.index(k)) for k in KEY]
    return reduce(lambda a, b: a | b, [null_if_token(p).isNull() for p in parts])


def gate_report(parsed: DataFrame) -> DataFrame:
    """Per file: the first failing gate (utf8, dialect, columns, empty, key) or NULL.

    File-level facts and record-level key checks are folded into one aggregate per
    path, so the report costs one shuffle of one small row per file and partition.
    """
    is_file = F.col("kind") == "file"
    is_record = F.col("kind") == "record"
    per_file = parsed.groupBy("path").agg(
        F.max(F.when(is_file, F.col("valid_utf8"))).alias("valid_utf8"),
        F.max(F.when(is_file, F.col("data_rows"))).alias("records"),
        F.max(F.when(is_file, F.col("short_records") + F.col("long_records"))).alias("bad_widths"),
        F.max(F.when(is_file, F.col("header").isNotNull())).alias("has_header"),
        F.any_value(F.when(is_file, F.col("header")), ignoreNulls=True).alias("header"),
        F.count_if(is_record & _bad_key_record()).alias("bad_keys"),
    )
    lowered = F.coalesce(F.transform("header", lambda h: F.lower(h)), F.array().cast("array<string>"))
    with_cols = per_file.withColumns({
        "lowered": lowered,
    }).withColumns({
        "missing": F.when(F.col("has_header"), missing_columns(F.col("lowered")))
        .otherwise(F.array().cast("array<string>")),
        "extra": F.when(F.col("has_header"), extra_columns(F.col("lowered")))
        .otherwise(F.array().cast("array<string>")),
        "repeats": F.size(repeated_names(F.col("lowered"))),
    })
    failure = (
        F.when(~F.col("valid_utf8"), "utf8")
        .when(~F.col("has_header") & (F.col("records") == 0), "empty")
        .when((F.col("repeats") > 0) | (F.col("bad_widths") > 0), "dialect")
        .when(F.col("has_header") & ((F.size("missing") > 0) | (F.size("extra") > 0)), "columns")
        .when(F.col("records") == 0, "empty")
        .when(F.col("bad_keys") > 0, "key")
    )
    return with_cols.select(
        "path",
        failure.isNull().alias("passed"),
        failure.alias("failure"),
        "missing",
        "extra",
        F.when(F.col("valid_utf8"), F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("data_rows"),
    )


def scan_records(parsed: DataFrame, clean_only: bool = False) -> DataFrame:
    """String rows bound by name, missing-value tokens nulled.

    With ``clean_only`` only records of files with a clean dialect and every expected
    column are kept.  The parser tells each record whether its file is clean, and there a
    field that is not bound means a missing column, so nothing is shuffled.
    """
    records = parsed.where(F.col("kind") == "record")
    if clean_only:
        expected = F.slice("bound", 1, len(SOURCE_COLUMNS))
        records = records.where(F.col("clean") & F.forall(expected, lambda v: v.isNotNull()))
    return records.select(
        "path",
        "record_no",
        *[null_if_token(F.get(F.col("bound"), i)).alias(c) for i, c in enumerate(SOURCE_COLUMNS)],
    )
