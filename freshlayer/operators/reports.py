"""Control reports over the layers: counts, key health, versions and profiles.

Every report is one declarative plan.  Aggregations group on the key (or on a
column value) with Spark's partial aggregation, so a key or value holding a third
of all rows is collapsed to one row per map task before the shuffle.  Totals that a
report needs next to per-group values are scalar subqueries, never joins.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshlayer.functions.keys import any_null, concatenated_key, differs
from freshlayer.functions.numbers import typed_value
from freshlayer.functions.text import load_day
from freshlayer.operators.dedup import latest_per_key
from freshlayer.spec import VARIANT_CALLS, TableSpec


def _row_count(df: DataFrame) -> Column:
    """Row count of ``df`` as a scalar subquery, usable inside another plan."""
    return df.select(F.count(F.lit(1))).scalar()


# --------------------------------------------------------------------- counts
def layer_row_counts(raw: DataFrame, state: DataFrame, final: DataFrame) -> DataFrame:
    """One row: rows of RAW, INT and FINAL (repeats count)."""
    tagged = (
        raw.select(F.lit("raw").alias("layer"))
        .unionByName(state.select(F.lit("int").alias("layer")))
        .unionByName(final.select(F.lit("final").alias("layer")))
    )
    return tagged.agg(
        F.count_if(F.col("layer") == "raw").alias("raw_rows"),
        F.count_if(F.col("layer") == "int").alias("int_rows"),
        F.count_if(F.col("layer") == "final").alias("final_rows"),
    )


def duplicates_removed(raw: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """One row: all RAW rows, the rows deduplication keeps, and the difference.

    Deduplication keeps exactly one row per distinct key (NULL parts group
    together), so the kept count is the number of key groups: one partial
    aggregate on the key gives both counts without ranking any row.
    """
    per_key = raw.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.count(F.lit(1)).alias("final_rows"),
    ).withColumn("removed", F.col("raw_rows") - F.col("final_rows"))


def table_summary(final: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Total records, distinct concatenated keys (NULL parts not counted), latest load."""
    return final.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct(concatenated_key(spec.key)).alias("unique_keys"),
        F.max(spec.version).alias("latest_update"),
    )


def key_collision_check(final: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Concatenated-key distinct count next to the exact distinct key count."""
    per_key = final.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n"))
    concat = per_key.select(concatenated_key(spec.key).alias("ck"), "n")
    return concat.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count_distinct("ck").alias("unique_keys"),
        F.count(F.lit(1)).alias("unique_keys_exact"),
    ).withColumn("collisions", F.col("unique_keys_exact") - F.col("unique_keys"))


def duplicate_keys(df: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Keys occurring more than once (NULL parts group together), with ``cant``."""
    return (
        df.groupBy(*spec.key)
        .agg(F.count(F.lit(1)).alias("cant"))
        .where(F.col("cant") > 1)
    )


def null_key_rows(state: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Key groups with a NULL part: copies piled up and distinct runs that wrote them."""
    return (
        state.where(any_null(spec.key))
        .groupBy(*spec.key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("ingestion_id").alias("runs"),
        )
    )


def hot_keys_top(raw: DataFrame, n: int = 20, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """The ``n`` keys with most rows (ties by key ascending, NULL last) and their share."""
    per_key = raw.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc()] + [F.col(k).asc_nulls_last() for k in spec.key]
    top = per_key.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        *spec.key,
        "rows",
        (F.col("rows") / _row_count(raw)).alias("share"),
    )


# ------------------------------------------------------------------- versions
def key_version_counts(raw: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Per key: rows, distinct non-NULL loads, first and last load."""
    v = F.col(spec.version)
    return raw.groupBy(*spec.key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(v).alias("loads"),
        F.min(v).alias("first_load"),
        F.max(v).alias("last_load"),
    )


def version_ties(raw: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Keys whose newest load holds two or more distinct full rows.

    Three aggregation steps, each on data the previous one reduced: distinct full
    rows with their multiplicity, then rows and distinct rows per (key, load), then
    the newest load per key.
    """
    full = raw.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("n"))
    per_load = full.groupBy(*spec.key, spec.version).agg(
        F.sum("n").cast("bigint").alias("tied_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    w = Window.partitionBy(*spec.key).orderBy(F.col(spec.version).desc_nulls_last())
    newest = per_load.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
    return newest.where(F.col("distinct_rows") >= 2).select(
        *spec.key, F.col(spec.version).alias("at"), "tied_rows", "distinct_rows"
    )


def key_version_history(raw: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Validity intervals: one row per key and distinct load, valid until the next load.

    Rows with a NULL key part or a NULL load time are left out.  The version of a
    load is its newest row under the deduplication tie order, found by an aggregate
    per (key, load) -- the max of a struct of the tie-break values, combined
    map-side -- so a key with a huge load is reduced before the shuffle; only the
    one-row-per-load result is windowed per key.
    """
    complete = raw.where(~any_null(spec.key) & F.col(spec.version).isNotNull())
    typed = complete.withColumns({c: typed_value(c, t) for c, t in spec.typed.items()})
    version = F.max(F.struct(*[F.col(c) for c in spec.tie_break_columns]))
    per_load = typed.groupBy(*spec.key, spec.version).agg(
        F.count(F.lit(1)).alias("rows_in_load"), version.alias("v")
    )
    nxt = Window.partitionBy(*spec.key).orderBy(spec.version)
    return per_load.select(
        *spec.key,
        F.col(spec.version).alias("valid_from"),
        F.lead(spec.version).over(nxt).alias("valid_to"),
        F.lead(spec.version).over(nxt).isNull().alias("is_current"),
        "rows_in_load", "v.pos", "v.qual", "v.valor", "v.origen",
    )


def exact_duplicate_rows(raw: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Rows repeated exactly in every column, with their multiplicity ``copies``."""
    return (
        raw.groupBy(*spec.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def final_key_coverage(raw: DataFrame, final: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Keys present in exactly one of RAW and FINAL (NULL equal to NULL)."""
    r = raw.select(*spec.key).distinct().withColumn("in_raw", F.lit(True)).alias("r")
    f = final.select(*spec.key).distinct().withColumn("in_final", F.lit(True)).alias("f")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"f.{k}")) for k in spec.key]
    joined = r.join(f, cond, "full_outer")
    return joined.where(F.col("in_raw").isNull() | F.col("in_final").isNull()).select(
        *[F.coalesce(F.col(f"r.{k}"), F.col(f"f.{k}")).alias(k) for k in spec.key],
        F.when(F.col("in_final").isNull(), F.lit("raw_only")).otherwise(F.lit("final_only")).alias("side"),
    )


def day_partition_counts(layers: dict[str, DataFrame], spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Rows per layer and UTC load day (NULL day for a NULL load time)."""
    tagged = None
    for name, df in layers.items():
        part = df.select(F.lit(name).alias("layer"), load_day(spec.version).alias("day"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("layer", "day").agg(F.count(F.lit(1)).alias("rows"))


def snapshot_diff(old: DataFrame, new: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Classify each key of two snapshots as inserted, deleted, updated or unchanged.

    Lineage is not compared: a run restamps it on every key it merges."""
    cols = spec.non_key_columns
    o = old.select(*spec.key, *[F.col(c).alias(f"o_{c}") for c in cols],
                   F.lit(True).alias("in_old")).alias("o")
    n = new.select(*spec.key, *[F.col(c).alias(f"n_{c}") for c in cols],
                   F.lit(True).alias("in_new")).alias("n")
    joined = o.join(n, [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in spec.key], "full_outer")
    changed = None
    for c in cols:
        d = differs(F.col(f"o_{c}"), F.col(f"n_{c}"))
        changed = d if changed is None else (changed | d)
    change = (
        F.when(F.col("in_old").isNull(), "inserted")
        .when(F.col("in_new").isNull(), "deleted")
        .when(changed, "updated")
        .otherwise("unchanged")
    )
    return joined.select(
        *[F.coalesce(F.col(f"o.{k}"), F.col(f"n.{k}")).alias(k) for k in spec.key],
        change.alias("change"),
        load_day(F.col(f"o_{spec.version}")).alias("old_day"),
        load_day(F.col(f"n_{spec.version}")).alias("new_day"),
    )


def state_as_of(typed_raw: DataFrame, instant, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """The deduplicated table as it stood at ``instant``: rows loaded by then only."""
    v = F.col(spec.version)
    seen = typed_raw.where(v.isNotNull() & (v <= F.lit(instant).cast("timestamp")))
    return latest_per_key(seen, spec)


# ---------------------------------------------------------------- final table
def origin_summary(final: DataFrame) -> DataFrame:
    """Per lab origin: rows, distinct samples, positives and the latest load."""
    return final.groupBy("origen").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("muestra").alias("samples"),
        F.count_if(F.col("resultado") == "POS").alias("positives"),
        F.max("fecha_copia").alias("latest"),
    )


def sample_result_summary(final: DataFrame) -> DataFrame:
    """Per sample and result value: rows and distinct non-NULL ids."""
    return final.groupBy("muestra", "resultado").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
    )


def chrom_summary(final: DataFrame) -> DataFrame:
    """Per chromosome label (exact text): rows, position range and mean quality."""
    return final.groupBy("chrom").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
        F.avg("qual").alias("mean_qual"),
    )


def column_profile(raw: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Per column: NULLs, distinct non-NULL values, shortest and longest text.

    Columns are unpivoted into ``(column, value)`` pairs and aggregated twice:
    first per distinct value (partial aggregation folds repeated values map-side),
    then per column.  Timestamps are measured on their
    ``YYYY-MM-DD HH:MM:SS.ffffff`` text.
    """
    def as_text(c: str) -> Column:
        if c == spec.version:
            return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.col(c).cast("string")

    pairs = raw.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), as_text(c).alias("value")) for c in spec.columns
        ])).alias("p")
    ).select("p.column", "p.value")
    per_value = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    length = F.char_length("value")
    out = per_value.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(length).cast("int").alias("min_len"),
        F.max(length).cast("int").alias("max_len"),
    )
    return out


def spelling_variants(df: DataFrame, columns) -> DataFrame:
    """Values that differ only in case or surrounding spaces.

    Groups the distinct ``columns`` tuples by their lower-cased, trimmed form and
    keeps the forms written more than one way: ``spellings`` distinct tuples and the
    ``rows`` they hold.  Two aggregations, the first folding repeats map-side.
    """
    cols = list(columns)
    per_value = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    folded = per_value.select(*[F.lower(F.trim(c)).alias(f"{c}_norm") for c in cols], "n")
    return (
        folded.groupBy(*[f"{c}_norm" for c in cols])
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("spellings") > 1)
    )


def conflicting_results(raw: DataFrame) -> DataFrame:
    """Samples with contradictory results for one variant, and the newest result.

    Ids, samples and results are compared without outer spaces and in upper case; rows
    that lack one are left out.  Rows without a load time count as results, never as
    the newest.  The history is first reduced to one row per result, so a control key
    with very many loads costs no more than any other.
    """
    parts = ["id", "muestra", "resultado"]
    clean = raw.select(*[F.upper(F.trim(c)).alias(c) for c in parts], "fecha_copia")
    per_result = clean.where(" and ".join(f"{c} <> ''" for c in parts)).groupBy(*parts).agg(F.max("fecha_copia").alias("newest"))
    per_pair = per_result.groupBy("id", "muestra").agg(
        F.array_sort(F.collect_list(F.struct("resultado", "newest"))).alias("found"), F.max("newest").alias("latest")
    )
    newest = F.filter("found", lambda x: x.newest == F.col("latest"))
    return per_pair.where(F.size("found") > 1).select(
        "id", "muestra", F.col("found.resultado").alias("results"), "latest", newest.getField("resultado").alias("newest_results")
    )


def lab_agreement(raw: DataFrame) -> DataFrame:
    """How often each two labs agree on the samples and variants that both report, and
    Cohen's kappa, which takes out the agreement that chance alone would bring.

    A lab's judgement of an (id, sample) is the result of its newest rows for it; where
    those differ it has none.  Text is compared without outer spaces and in upper case;
    rows that lack a part or a load time are left out.  Labs meet case by case, one row
    each, and every later step works on counts for each pair of labs and results.
    """
    parts = ["id", "muestra", "origen", "resultado"]
    clean = raw.where("fecha_copia is not null").select(*[F.upper(F.trim(c)).alias(c) for c in parts], "fecha_copia")
    per_result = clean.where(" and ".join(f"{c} <> ''" for c in parts)).groupBy(*parts).agg(F.max("fecha_copia").alias("newest"))
    per_lab = per_result.groupBy("id", "muestra", "origen").agg(
        F.collect_list(F.struct("resultado", "newest")).alias("found"), F.max("newest").alias("latest")
    )
    standing = per_lab.withColumn("found", F.filter("found", lambda x: x.newest == F.col("latest"))).where(F.size("found") == 1)
    judged = standing.select("id", "muestra", F.col("origen").alias("lab"), F.col("found")[0].resultado.alias("result"))
    other = judged.select("id", "muestra", F.col("lab").alias("lab_b"), F.col("result").alias("result_b"))
    pairs = (
        judged.withColumnsRenamed({"lab": "lab_a", "result": "result_a"}).join(other, ["id", "muestra"]).where("lab_a < lab_b")
        .groupBy("lab_a", "lab_b", "result_a", "result_b").agg(F.count("*").alias("n"))
    )
    none = F.lit(0).cast("bigint")
    agreed = F.when(F.col("result_a") == F.col("result_b"), F.col("n")).otherwise(none)
    sides = F.inline(F.array(
        F.struct(F.col("result_a").alias("value"), F.col("n").alias("at_a"), none.alias("at_b"), agreed.alias("agreed")),
        F.struct(F.col("result_b").alias("value"), none.alias("at_a"), F.col("n").alias("at_b"), none.alias("agreed")),
    ))
    per_value = pairs.select("lab_a", "lab_b", sides).groupBy("lab_a", "lab_b", "value").agg(
        *[F.sum(c).alias(c) for c in ("at_a", "at_b", "agreed")]
    )

    def exact(c):  # products of counts outgrow 64 bits
        return F.col(c).cast("decimal(18,0)")

    totals = per_value.groupBy("lab_a", "lab_b").agg(
        F.sum("at_a").alias("compared"), F.sum("agreed").alias("agreed"), F.sum(exact("at_a") * exact("at_b")).alias("chance")
    )
    above = (exact("compared") * exact("agreed") - F.col("chance")).cast("double")
    most = (exact("compared") * exact("compared") - F.col("chance")).cast("double")
    return totals.select(
        "lab_a", "lab_b", "compared", "agreed", (F.col("agreed") / F.col("compared")).alias("agreement"),
        F.when(most != 0, above / most).alias("kappa"),
    )


def load_contribution(typed_raw: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """Per load: its rows and keys, which keys were new, changed or merely sent again,
    and for which keys no later load came.

    A key's version in a load is found by an aggregate that starts before the shuffle;
    the window per key then holds one row per load.  Rows without a load time are left out.
    """
    version = F.max(F.struct(*[F.col(c) for c in spec.tie_break_columns]))
    per_load = typed_raw.where(F.col(spec.version).isNotNull()).groupBy(*spec.key, spec.version).agg(
        F.count(F.lit(1)).alias("n"), version.alias("v")
    )
    by_time = Window.partitionBy(*spec.key).orderBy(spec.version)
    seen = per_load.select(
        spec.version, "n",
        F.lag(spec.version).over(by_time).isNull().alias("is_new"),
        F.lead(spec.version).over(by_time).isNull().alias("stands"),
        F.col("v").eqNullSafe(F.lag("v").over(by_time)).alias("same"),
    )
    return seen.groupBy(spec.version).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if("is_new").alias("new_keys"),
        F.count_if(~F.col("is_new") & ~F.col("same")).alias("changed_keys"),
        F.count_if(~F.col("is_new") & F.col("same")).alias("resent_keys"),
        F.count_if("stands").alias("standing_keys"),
    )


def genotypes(raw: DataFrame) -> DataFrame:
    """The alleles, as text, of each variant and sample in its newest row, whatever the result.

    ``format`` names the colon-separated fields of ``valor``; the field ``GT`` lists the
    alleles.  Without it there are none.
    """
    per_sample = replace(VARIANT_CALLS, key=("id", "muestra"))
    newest = latest_per_key(raw.where(~any_null(per_sample.key)), per_sample, text=True)
    at = F.array_position(F.split("format", ":"), "GT")
    genotype = F.when(at > 0, F.get(F.split("valor", ":"), (at - 1).cast("int")))
    return newest.select("id", "muestra", F.coalesce(F.split(genotype, "[/|]"), F.array()).alias("alleles"))


def variant_frequency(raw: DataFrame) -> DataFrame:
    """Per variant: how many samples have a known genotype, how many carry an alternate
    allele, and the share of alternate alleles.

    Allele 0 is the reference, another whole number an alternate and anything else unknown.
    """
    known = F.filter("alleles", lambda a: a.rlike("^[0-9]+$"))
    counted = genotypes(raw).select(
        "id", F.size(known).alias("known"), F.size(F.filter(known, lambda a: ~a.rlike("^0+$"))).alias("alt")
    )
    return counted.groupBy("id").agg(
        F.count_if(F.col("known") > 0).alias("samples"),
        F.count_if(F.col("alt") > 0).alias("carriers"),
        F.sum("known").alias("alleles"),
        F.sum("alt").alias("alt_alleles"),
        F.try_divide(F.sum("alt"), F.sum("known")).alias("frequency"),
    )


def largest_load(raw: DataFrame, spec: TableSpec = VARIANT_CALLS) -> Column:
    """Time of the load with the most rows, the latest one on a tie, as a scalar."""
    loads = raw.where(F.col(spec.version).isNotNull()).groupBy(spec.version).agg(F.count(F.lit(1)).alias("n"))
    return loads.agg(F.max(F.struct("n", spec.version))[spec.version].alias("load")).scalar()


def rollback_effects(held: DataFrame, load: Column, final: DataFrame, spec: TableSpec = VARIANT_CALLS) -> DataFrame:
    """For each key of ``held`` (rows of an undone load) what stands in ``final``, built
    without that load: nothing, an older row brought back, or the newer row as before."""
    keys = held.select(*spec.key).distinct().alias("k")
    joined = keys.join(final.withColumn("found", F.lit(True)).alias("f"),
                       [F.col(f"k.{c}").eqNullSafe(F.col(f"f.{c}")) for c in spec.key], "left")
    effect = (
        F.when(F.col("found").isNull(), "removed")
        .when(F.col(f"f.{spec.version}") > load, "unaffected")
        .otherwise("restored")
    )
    return joined.select(*[f"k.{c}" for c in spec.key], effect.alias("effect"),
                         F.col(f"f.{spec.version}").alias("stands_from"), "f.pos", "f.qual", "f.valor", "f.origen")
