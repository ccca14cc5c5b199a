"""How well lots would do as medicines: results side by side, worst lots, storage, replicates, motifs.

Result tables are reduced by partial aggregation before they meet another
table, so a sample with a large share of all rows never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lablens.functions.expressions import finite
from lablens.functions.predicates import is_false
from lablens.operators.joins import union_all
from lablens.plans.qc import curated_lots
from lablens.session import reuse

Tables = Mapping[str, DataFrame]

# Result tables with the column that names the sample.
RESULT_TABLES = {
    "product_results": "final_product_id",
    "stability": "sample_id",
    "polyreactivity": "final_product_id",
    "ac_sins": "final_product_id",
    "ce_peak": "sample",
    "hplc_peak": "sample",
}
REPLICATE_TABLES = ("product_results", "stability", "polyreactivity", "ac_sins")

# Measures of developability; of these, higher values are better.
MEASURES = ("tm", "sec_purity", "polyins_od", "polydna_od", "ac_sins_shift")
HIGHER_IS_BETTER = ("tm", "sec_purity")
# Ranges that a measure's values are dealt to for ranking.
RANK_RANGES = 200

# Sequence motifs that degrade or carry sugar. Only ASCII letters ignore case.
LIABILITIES = {
    "deamidation": "(?i)^NG",
    "isomerisation": "(?i)^DG",
    "glycosylation": "(?i)^N[^Pp][ST]",
    "cysteine": "(?i)^C",
}
LONGEST_MOTIF = 3


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, DoubleType)]


def values_by_measure(df: DataFrame, *keep: Column) -> DataFrame:
    """One row per distinct row and present double column: ``keep``, ``measure`` and ``value``."""
    doubles = _double_columns(df)
    # Grouping turns -0.0 into 0.0, so the stored values are carried along.
    rows = df.groupBy(*df.columns).agg(*[F.first(c).alias(f"_{c}") for c in doubles])
    cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"_{c}").alias("value")) for c in doubles])
    return rows.select(*keep, F.inline(cells)).where(F.col("value").isNotNull())


def results_long(tables: Tables) -> DataFrame:
    """All assay results, one measurement per row, with the display id of its experiment."""

    def column(df: DataFrame, name: str, kind: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None).cast(kind)

    parts = []
    for name, sample in RESULT_TABLES.items():
        df = tables[name]
        parts.append(values_by_measure(
            df, F.col(sample).alias("sample"), F.lit(name).alias("source"),
            column(df, {"hplc_peak": "assay_type", "ce_peak": "gel_types"}.get(name, ""), "string").alias("kind"),
            column(df, "peak_number", "int").alias("peak"),
            F.col("acquired_at" if name == "hplc_peak" else "created_at").alias("measured_at"),
            column(df, "entry_id", "string").alias("entry_id")))
    entries = tables["entry"].select(F.col("id").alias("entry_id"), F.col("display_id").alias("experiment"))
    return union_all(parts).join(entries, "entry_id", "left").select(
        "sample", "source", "kind", "peak", "measure", "value", "measured_at", "experiment")


def lot_measures(tables: Tables) -> DataFrame:
    """Each curated lot's worst replicate per measure (for SEC purity, its main peak)."""

    def number(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    def rows(table: str, sample: str, **measures: Column) -> DataFrame:
        return tables[table].select(F.col(sample).alias("final_product_id"), *[
            measures.get(m, F.lit(None).cast("double")).alias(m) for m in MEASURES])

    results = union_all([
        rows("stability", "sample_id", tm=number("tm1_c")),
        rows("hplc_peak", "sample", sec_purity=F.when(F.col("assay_type") == "SEC", number("percent_area"))),
        rows("polyreactivity", "final_product_id", polyins_od=number("insulin_average_od"),
             polydna_od=number("dna_average_od")),
        rows("ac_sins", "final_product_id", ac_sins_shift=number("wavelength_shift_relative_to_pbs_control")),
    ])
    worst = results.groupBy("final_product_id").agg(*[(F.min if m == "tm" else F.max)(m).alias(m) for m in MEASURES])
    lots = curated_lots(tables["final_product"]).select(F.col("id").alias("final_product_id"))
    return worst.where(F.coalesce(*MEASURES).isNotNull()).join(lots, "final_product_id", "left_semi")


def _badness(measure: str) -> Column:
    return -F.col(measure) if measure in HIGHER_IS_BETTER else F.col(measure)


def worst_tenth_limits(lots: DataFrame) -> DataFrame:
    """Per measure, the mildest badness that at least 90 % of the lots beat: ``measure``, ``limit``.

    Exact, without sorting all lots in one task: distinct values are dealt to
    ranges of about equal size, ranked within their range, and the lots in
    better ranges are added.
    """
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), _badness(m).alias("bad")) for m in MEASURES])
    values = lots.select(F.inline(cells)).where(F.col("bad").isNotNull())
    counts = reuse(values.groupBy("measure", "bad").agg(F.count(F.lit(1)).alias("n")), "measure-values")
    shares = [i / RANK_RANGES for i in range(1, RANK_RANGES)]
    bounds = counts.groupBy("measure").agg(F.percentile_approx("bad", shares).alias("bounds"))
    # One row per measure.
    ranged = counts.join(F.broadcast(bounds), "measure").select(
        "measure", "bad", "n", F.size(F.filter("bounds", lambda b: b < F.col("bad"))).alias("range"))
    in_order = Window.partitionBy("measure").orderBy("range")
    offsets = ranged.groupBy("measure", "range").agg(F.sum("n").alias("in_range")).select(
        "measure", "range", (F.sum("in_range").over(in_order) - F.col("in_range")).alias("before"),
        F.sum("in_range").over(Window.partitionBy("measure")).alias("total"))
    within = Window.partitionBy("measure", "range").orderBy("bad")
    ranked = ranged.withColumn("ahead", F.sum("n").over(within) - F.col("n"))
    # At most RANK_RANGES rows per measure.
    better = ranked.join(F.broadcast(offsets), ["measure", "range"])
    return better.where(10 * (F.col("before") + F.col("ahead")) >= 9 * F.col("total")).groupBy("measure").agg(
        F.min("bad").alias("limit"))


def developability_flags(tables: Tables) -> DataFrame:
    """Measures of every curated lot, and which of them are among the worst tenth of all lots."""
    lots = reuse(lot_measures(tables), "lot-measures")
    # One number per measure.
    limits = {r.measure: r.limit for r in worst_tenth_limits(lots).collect()}
    flagged = F.filter(F.array(*[F.when(_badness(m) >= F.lit(limits.get(m)), F.lit(m)) for m in sorted(MEASURES)]),
                       lambda m: m.isNotNull())
    return lots.select("final_product_id", *MEASURES, flagged.alias("flagged"), F.size(flagged).alias("flags"))


def cdr_liabilities(entity: DataFrame, variable_chain: DataFrame) -> DataFrame:
    """Every occurrence of a risky motif in the CDRs of active entities, overlapping ones included.

    Each chain is searched once, then handed to all entities that use it.
    """
    cdrs = F.array(*[F.struct(F.lit(i).alias("cdr"), F.col(f"cdr{i}").alias("letters")) for i in (1, 2, 3)])
    spots = variable_chain.where(is_false("archived")).select(F.col("id").alias("chain_id"), F.inline(cdrs)).where(
        F.length("letters") > 0).select(
        "chain_id", "cdr", "letters", F.explode(F.sequence(F.lit(1), F.length("letters"))).alias("position"))
    ahead = F.substring("letters", F.col("position"), F.lit(LONGEST_MOTIF))
    motifs = F.array(*[F.struct(F.lit(name).alias("liability"), F.regexp_extract(ahead, pattern, 0).alias("motif"))
                       for name, pattern in LIABILITIES.items()])
    found = spots.select("chain_id", "cdr", "position", F.inline(motifs)).where(F.col("motif") != "")
    sides = F.array(*[F.struct(F.lit(side.upper()).alias("chain"), F.col(side).alias("chain_id"))
                      for side in ("vh", "vl")])
    used = entity.where(is_false("archived")).select("id", F.col("registry_id").alias("entity_id"), F.inline(sides))
    return used.join(found, "chain_id").select("id", "entity_id", "chain", "cdr", "position", "liability", "motif")


def purity_drift(hplc_peak: DataFrame) -> DataFrame:
    """Trend of each sample's SEC main peak over its measuring dates, for samples with two dates or more."""
    sec = hplc_peak.where(F.col("assay_type") == "SEC").select(
        "sample", F.col("acquired_at").cast("date").alias("date"), finite("percent_area").alias("purity"))
    daily = sec.where(F.col("purity").isNotNull() & F.col("date").isNotNull()).groupBy("sample", "date").agg(
        F.max("purity").alias("purity"))
    return daily.groupBy("sample").agg(
        F.count(F.lit(1)).alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("purity", "date").alias("first_purity"),
        F.max_by("purity", "date").alias("last_purity"),
        (30 * F.regr_slope("purity", F.unix_date("date").cast("double"))).alias("change_per_30_days"),
    ).where(F.col("dates") >= 2)


def repeatability(spark: SparkSession, tables: Tables) -> DataFrame:
    """Per measure, how far replicate results of one lot differ (pooled standard deviation)."""
    names = [(t, c) for t in REPLICATE_TABLES for c in _double_columns(tables[t])]
    values = union_all([
        values_by_measure(tables[t], F.lit(t).alias("table_name"), F.col(RESULT_TABLES[t]).alias("sample"))
        for t in REPLICATE_TABLES]).withColumn("value", finite("value")).where(F.col("value").isNotNull())
    lots = values.where(F.col("sample").isNotNull()).groupBy("table_name", "measure", "sample").agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("value") != F.max("value")).alias("differs"),
        (F.var_pop("value") * F.count(F.lit(1))).alias("squares"),
    ).where(F.col("n") >= 2)
    spread = lots.groupBy("table_name", "measure").agg(
        F.count(F.lit(1)).alias("lots"), F.sum("n").alias("results"),
        F.sum(F.col("differs").cast("long")).alias("lots_differing"), F.sum("squares").alias("squares"))
    measures = spark.createDataFrame(names, "table_name string, measure string")
    return measures.join(spread, ["table_name", "measure"], "left").select(
        "table_name", "measure",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lots", "results", "lots_differing")],
        F.sqrt(F.col("squares") / (F.col("results") - F.col("lots"))).alias("pooled_sd"))
