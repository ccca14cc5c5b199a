"""Composition report: which binder sits in each arm of a process's molecule.

Plan shape: cohort processes -> one component table (process, DNA, part,
chain) built from the JSON link lists by explode + equi-join -> per slot a
filter on the slot rules and a join to the binders -> per process name the
distinct candidates of each slot -> the combinations that agree with the Fc
arms -> distinct, sorted.

The slot rules are data (``SLOTS``), not six copies of a query; that table's
size is fixed by the configuration, so it is broadcast. Every data table,
the part catalog included, is joined by key and left to adaptive execution,
which broadcasts a side only after measuring it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lablens.functions.expressions import registry_number
from lablens.functions.predicates import HEAVY_LIGHT_CUT, is_false
from lablens.operators.joins import members, members_left
from lablens.plans.cohort import DEFAULT_MW_TARGET, process_cohort, process_cohort_report
from lablens.session import reuse
from lablens.sources.id_lists import parse_ids

Tables = Mapping[str, DataFrame]

# Placeholder binders that never count as the binder of a slot.
PLACEHOLDER_ENTITIES = ("ENTITY_001", "ENTITY_002")


@dataclass(frozen=True)
class Slot:
    """How one arm of the molecule is recognised.

    parts: part registry ids of the arm. heavy: DNA MW above the cut
    (else below). chain_side: entity column matched to the DNA's chain id.
    allow_list: the process's entity allow-list limits the match.
    require: 'none' (keep every row), 'active' (keep rows whose binder was
    found and is active) or 'active_if_unknown_mw' (rows below the cut are
    kept as they are; rows of unknown MW only with an active binder).
    exclude: extra registry ids dropped from the kept rows.
    labels: part registry id to part label; other parts get
    ``default_label``.
    """

    name: str
    parts: tuple[str, ...]
    heavy: bool
    chain_side: str
    allow_list: bool = False
    require: str = "none"
    exclude: tuple[str, ...] = ()
    labels: tuple[tuple[str, str], ...] = ()
    default_label: str | None = None


# The arm rules of the lab's construct catalog.
SLOTS: dict[str, Slot] = {
    "fc1": Slot("fc1", ("PART_001", "PART_002", "PART_003", "PART_004", "PART_005", "PART_006", "PART_007"),
                heavy=True, chain_side="vl"),
    "fc3": Slot("fc3", ("PART_003", "PART_004", "PART_008", "PART_009", "PART_010", "PART_011", "PART_012", "PART_013"),
                heavy=True, chain_side="vl"),
    "m": Slot("m", ("PART_014",), heavy=False, chain_side="vl"),
    "b": Slot("b", ("PART_015", "PART_016", "PART_017"), heavy=False, chain_side="vh", allow_list=True, require="active",
              labels=(("PART_015", "B1/B2"), ("PART_016", "B1/B2")), default_label="other"),
    "a": Slot("a", ("PART_014", "PART_018"), heavy=False, chain_side="vh", allow_list=True, require="active",
              exclude=("ENTITY_003",), default_label="ck/CH1"),
    "t": Slot("t", ("PART_019", "PART_020", "PART_021"), heavy=False, chain_side="vh", allow_list=True,
              require="active_if_unknown_mw",
              labels=(("PART_019", "T1/T2"), ("PART_020", "T1/T2 Tmopt")), default_label="other"),
}

LINKER_TYPE = "Linker"


# ---------------------------------------------------------------------------
# Components
# ---------------------------------------------------------------------------

def components(tables: Tables, mw_target: float = DEFAULT_MW_TARGET, processes: DataFrame | None = None) -> DataFrame:
    """Every (process, DNA, part, chain) reached through the link lists.

    Repeated ids count once and ids naming no row are ignored. A process
    with no DNA keeps one row of NULLs, a DNA with no part a NULL part and a
    DNA with no known chain a NULL chain. Columns: process_id, process,
    allow_ids, dna_id, dna_mw, dna_chains, dna_entity, part_id,
    part_registry_id, part_name, part_type, amino_acids, chain_id.
    """
    procs = processes if processes is not None else process_cohort(tables["source_process"], mw_target)
    # The parsed cohort processes and the DNA they reach each feed several
    # joins below; both are materialised once (see ``lablens.session.reuse``).
    procs = reuse(procs.select(
        F.col("id").alias("process_id"), F.col("name").alias("process"),
        parse_ids(F.col("entity")).alias("allow_ids"), parse_ids(F.col("expression_dnas")).alias("dna_ids")),
        "cohort_processes")
    dna = tables["expression_dna"].select(
        F.col("id").alias("dna_id"),
        F.col("expressed_protein_mw_computed").alias("dna_mw"),
        F.col("variable_chain_dna_subsequences").alias("dna_chains"),
        F.col("entity").alias("dna_entity"),
        parse_ids(F.col("part_subsequences")).alias("part_ids"),
        parse_ids(F.col("variable_chain_dna_subsequences")).alias("chain_ids"),
    )
    parts = tables["dna_part"].select(
        F.col("id").alias("part_id"), F.col("registry_id").alias("part_registry_id"),
        F.col("descriptive_name").alias("part_name"), "part_type", "amino_acids")
    chains = tables["variable_chain"].select(F.col("id").alias("chain_id"))

    proc_dna = members_left(procs, "process_id", "dna_ids", dna, "dna_id")
    # Only DNA reached by a cohort process is walked further.
    dna = reuse(dna.join(proc_dna.select("dna_id"), "dna_id", "left_semi"), "reached_dna")
    dna_part = members_left(dna, "dna_id", "part_ids", parts, "part_id")
    dna_chain = members_left(dna, "dna_id", "chain_ids", chains, "chain_id")

    out = (
        procs.select("process_id", "process", "allow_ids")
        .join(proc_dna, "process_id", "left")
        .join(dna.select("dna_id", "dna_mw", "dna_chains", "dna_entity"), "dna_id", "left")
        .join(dna_part, "dna_id", "left")
        .join(parts, "part_id", "left")
        .join(dna_chain, "dna_id", "left")
    )
    return out.select(
        "process_id", "process", "allow_ids", "dna_id", "dna_mw", "dna_chains", "dna_entity",
        "part_id", "part_registry_id", "part_name", "part_type", "amino_acids", "chain_id")


def process_components(tables: Tables, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    return components(tables, mw_target).select(
        "process_id", "process", "dna_id", "dna_mw", "part_id", "part_registry_id", "part_type",
        "chain_id").distinct()


# ---------------------------------------------------------------------------
# Slots
# ---------------------------------------------------------------------------

def _binders(entity: DataFrame) -> DataFrame:
    """Binders that may fill a slot: the placeholders are never matched."""
    return entity.where(~F.col("registry_id").isin(list(PLACEHOLDER_ENTITIES)))


def slot_rules(spark, slots: Mapping[str, Slot] = SLOTS) -> DataFrame:
    """The slot rules as a small table, one row per (slot, part).

    Its size is fixed by the construct catalog's configuration, not by the
    data, so it is always broadcast. A part may serve several slots.
    """
    rows = []
    for slot in slots.values():
        labels = dict(slot.labels)
        for part in slot.parts:
            rows.append((slot.name, part, slot.heavy, slot.chain_side, slot.allow_list, slot.require,
                         list(slot.exclude), labels.get(part, slot.default_label)))
    schema = ("slot string, part_registry_id string, heavy boolean, chain_side string, "
              "allow_list boolean, require string, exclude array<string>, part_label string")
    return spark.createDataFrame(rows, schema)


def all_slot_rows(comps: DataFrame, tables: Tables, slots: Mapping[str, Slot] = SLOTS) -> DataFrame:
    """Component rows of every slot with the binder matched through the chain.

    One pass for all slots: the components meet the broadcast rules table on
    the part, then one left join meets the binders on (chain id, chain side).
    The allow-list is a residual condition of that join, so a binder it does
    not admit leaves the row with NULL binder columns instead of dropping it.
    The slot's requirement is applied after the join.
    """
    rules = F.broadcast(slot_rules(comps.sparkSession, slots))
    mw = F.col("dna_mw")
    rows = comps.join(rules, "part_registry_id").where(
        F.when(F.col("heavy"), mw > HEAVY_LIGHT_CUT).otherwise(
            (mw < HEAVY_LIGHT_CUT) | (mw.isNull() & (F.col("require") == F.lit("active_if_unknown_mw")))))
    # Each binder once per chain side, from a single scan of the entity table.
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("chain")) for side in ("vh", "vl")])
    ents = _binders(tables["entity"]).select(
        F.col("id").alias("entity_id"), F.col("registry_id").alias("entity_registry_id"),
        F.col("bispecific_target_descriptive_naming").alias("target"), F.col("vh"),
        F.col("entity_number"), F.col("archived").alias("_archived"),
        F.explode(sides).alias("_s"),
    ).select("*", F.col("_s.side").alias("_side"), F.col("_s.chain").alias("_chain")).drop("_s").where(
        F.col("_chain").isNotNull())
    admitted = (~rows["allow_list"]) | (F.size(rows["allow_ids"]) == 0) | F.array_contains(
        rows["allow_ids"], ents["entity_id"])
    cond = (rows["chain_id"] == ents["_chain"]) & (rows["chain_side"] == ents["_side"]) & admitted
    joined = rows.join(ents, cond, "left")
    active = F.col("entity_id").isNotNull() & is_false("_archived")
    req = F.col("require")
    keep = (
        F.when(req == F.lit("active"), active)
        .when(req == F.lit("active_if_unknown_mw"), (mw < HEAVY_LIGHT_CUT) | (mw.isNull() & active))
        .otherwise(F.lit(True))
    ) & ~F.coalesce(F.array_contains(F.col("exclude"), F.col("entity_registry_id")), F.lit(False))
    return joined.where(keep).drop("heavy", "chain_side", "allow_list", "require", "exclude", "_side", "_chain")


def slot_rows(comps: DataFrame, tables: Tables, slot: Slot) -> DataFrame:
    """Rows of a single slot (see ``all_slot_rows``)."""
    return all_slot_rows(comps, tables, {slot.name: slot})


def _chain_names(tables: Tables) -> DataFrame:
    return tables["variable_chain"].select(F.col("id").alias("chain_id"), F.col("name").alias("chain_name"))


def fc_slot(tables: Tables, name: str, mw_target: float = DEFAULT_MW_TARGET,
            comps: DataFrame | None = None) -> DataFrame:
    comps = comps if comps is not None else components(tables, mw_target)
    rows = slot_rows(comps, tables, SLOTS[name])
    return rows.select("process", "dna_id", "part_registry_id", "part_id", "part_name",
                       "entity_registry_id").distinct()


M_COLUMNS = ["process", "dna_id", "part_registry_id", "part_id", "part_name", "entity_id",
             "entity_registry_id", "target", "dna_chains", "dna_entity", "entity_number_parsed"]
FAB_COLUMNS = M_COLUMNS + ["chain_name", "vh", "entity_number", "part_label"]


def fab_slot(tables: Tables, name: str, mw_target: float = DEFAULT_MW_TARGET,
             comps: DataFrame | None = None) -> DataFrame:
    """Fab arm rows (M, B, A or T) with parsed entity numbers and labels."""
    slot = SLOTS[name]
    comps = comps if comps is not None else components(tables, mw_target)
    rows = slot_rows(comps, tables, slot).withColumn(
        "entity_number_parsed", registry_number("entity_registry_id"))
    if name == "m":
        return rows.select(*M_COLUMNS).distinct()
    rows = rows.join(_chain_names(tables), "chain_id", "left")
    return rows.select(*FAB_COLUMNS).distinct()


def linker_sequences(tables: Tables, mw_target: float = DEFAULT_MW_TARGET,
                     comps: DataFrame | None = None) -> DataFrame:
    """Linker parts on heavy constructs with their amino-acid sequence."""
    comps = comps if comps is not None else components(tables, mw_target)
    rows = comps.where((F.col("part_type") == F.lit(LINKER_TYPE)) & (F.col("dna_mw") > HEAVY_LIGHT_CUT))
    return rows.select("process", "dna_id", "part_registry_id", "part_id", "part_name", "part_type",
                       "amino_acids").distinct()


# ---------------------------------------------------------------------------
# The report
# ---------------------------------------------------------------------------

FAB_ARMS = ("m", "b", "a", "t")


def _agree(*arms: Column) -> Column:
    """Whether binders (structs of id ``e`` and membership ``i1`` in Fc1, ``i3`` in Fc3) may share a molecule."""
    present = F.array_distinct(F.filter(F.array(*arms), lambda x: x["e"].isNotNull()))
    x, y = F.get(present, 0), F.get(present, 1)
    return (F.size(present) <= 1) | ((F.size(present) == 2) & ((x["i1"] & y["i3"]) | (y["i1"] & x["i3"])))


def composition_report(tables: Tables, mw_target: float = DEFAULT_MW_TARGET, sort: bool = True) -> DataFrame:
    """Per cohort process, the consistent binder combinations of its arms.

    Slots are combined per process name: every slot contributes its
    distinct binders (a slot with no rows contributes one NULL). A
    combination is consistent when each present B, A and T binder equals the
    combination's Fc1 or Fc3 binder. That is decided without forming Fc1 x
    Fc3 pairs: the distinct present binders among B, A and T may number at
    most two; one must lie in Fc1 or Fc3, and two must split as one in Fc1
    and the other in Fc3.

    The slot rows are reduced to distinct (name, slot, binder) once and
    grouped by process name in a single aggregation that gathers the Fc sets
    and each arm's candidates (bounded by the binders one name's DNA can
    reach). Candidates outside both Fc sets are dropped from B, A and T. The
    arms are then exploded one by one, each filtered by those before it, so
    inconsistent combinations are never formed, the arms are never
    self-joined and the component plan is evaluated once.
    """
    procs = process_cohort(tables["source_process"], mw_target)
    comps = components(tables, mw_target, procs)
    names = procs.select(F.col("name").alias("process")).distinct()

    found = all_slot_rows(comps, tables).select(
        "process", "slot", F.col("entity_registry_id").alias("e")).distinct()
    gathered = found.groupBy("process").agg(
        F.collect_set(F.when(F.col("slot") == F.lit("fc1"), F.col("e"))).alias("_fc1"),
        F.collect_set(F.when(F.col("slot") == F.lit("fc3"), F.col("e"))).alias("_fc3"),
        *[F.collect_list(F.when(F.col("slot") == F.lit(s), F.struct(F.col("e").alias("e")))).alias(f"_{s}")
          for s in FAB_ARMS],
    )
    per_name = names.join(gathered, "process", "left")
    fc1 = F.coalesce(F.col("_fc1"), F.array().cast("array<string>"))
    fc3 = F.coalesce(F.col("_fc3"), F.array().cast("array<string>"))
    none = F.array(F.struct(F.lit(None).cast("string").alias("e")))

    def candidates(s: str) -> Column:
        arr = F.coalesce(F.col(f"_{s}"), F.array().cast("array<struct<e:string>>"))
        arr = F.when(F.size(arr) == 0, none).otherwise(arr)
        if s != "m":
            arr = F.filter(arr, lambda x: x["e"].isNull() | F.array_contains(fc1, x["e"])
                           | F.array_contains(fc3, x["e"]))
        return F.transform(arr, lambda x: F.struct(
            x["e"].alias("e"),
            F.coalesce(F.array_contains(fc1, x["e"]), F.lit(False)).alias("i1"),
            F.coalesce(F.array_contains(fc3, x["e"]), F.lit(False)).alias("i3")))

    # One arm after another; a binder that contradicts those already placed is
    # never added. M agrees with everything, so it comes last.
    rows = per_name.select("process", *[candidates(s).alias(s) for s in FAB_ARMS])
    placed: list[Column] = []
    for arm in ("b", "a", "t", "m"):
        fitting = F.col(arm) if arm == "m" else F.filter(arm, lambda x: _agree(*placed, x))
        rows = rows.select(*[c for c in rows.columns if c != arm], F.explode(fitting).alias(arm))
        placed.append(F.col(arm))
    combos_df = rows.select("process", *[F.col(f"{s}.e").alias(s) for s in FAB_ARMS])

    base = process_cohort_report(tables["source_process"], mw_target)
    # Every name keeps at least one combination unless all of them failed, in
    # which case its processes have no row: an inner join.
    out = base.join(combos_df, "process", "inner").select(
        "id", "process", "spentity", "format", "process_registered_at",
        *[F.col(s).alias(f"{s}_entity_id") for s in FAB_ARMS],
        *[registry_number(s).alias(f"{s}_entity_number") for s in FAB_ARMS],
    ).distinct()
    if sort:
        out = out.orderBy(F.col("process").asc_nulls_last())
    return out


def entity_process_usage(tables: Tables, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    """How many cohort processes use each binder in any Fab arm."""
    rep = composition_report(tables, mw_target, sort=False)
    arms = rep.select("id", F.explode(F.array(
        *[F.struct(F.lit(a).alias("arm"), F.col(f"{a}_entity_id").alias("e")) for a in ("m", "b", "a", "t")]
    )).alias("x")).select("id", "x.arm", "x.e").where(F.col("e").isNotNull()).distinct()
    return arms.groupBy(F.col("e").alias("entity_registry_id")).agg(
        F.count_distinct("id").alias("processes"),
        F.array_sort(F.collect_set("arm")).alias("arms"))


def bispecific_pair_inventory(tables: Tables, mw_target: float = DEFAULT_MW_TARGET) -> DataFrame:
    """B and A arm binder pairs with the number of processes carrying each."""
    rep = composition_report(tables, mw_target, sort=False)
    pairs = rep.where(F.col("b_entity_id").isNotNull() & F.col("a_entity_id").isNotNull())
    return pairs.groupBy("b_entity_id", "a_entity_id").agg(F.count_distinct("id").alias("processes")).withColumn(
        "same_binder", F.col("b_entity_id") == F.col("a_entity_id"))


def membership_inner(tables: Tables) -> DataFrame:
    """(process, DNA) pairs where the process's DNA list holds the DNA id."""
    procs = tables["source_process"].select(F.col("id").alias("process_id"),
                                            parse_ids(F.col("expression_dnas")).alias("dna_ids"))
    return members(procs, "process_id", "dna_ids", tables["expression_dna"], "id", "dna_id")


def membership_left(tables: Tables) -> DataFrame:
    procs = tables["source_process"].select(F.col("id").alias("process_id"),
                                            parse_ids(F.col("expression_dnas")).alias("dna_ids"))
    return members_left(procs, "process_id", "dna_ids", tables["expression_dna"], "id", "dna_id")


def allow_list_join(tables: Tables) -> DataFrame:
    """Entities each process's allow-list admits among its DNA's heavy chains.

    Whole tables, no cohort. One row per distinct (process, chain, entity);
    a chain with no admitted entity gives a NULL entity.
    """
    procs = tables["source_process"].select(
        F.col("id").alias("process_id"), parse_ids(F.col("entity")).alias("allow_ids"),
        parse_ids(F.col("expression_dnas")).alias("dna_ids"))
    dna = tables["expression_dna"].select(
        F.col("id").alias("dna_id"), parse_ids(F.col("variable_chain_dna_subsequences")).alias("chain_ids"))
    proc_dna = members(procs, "process_id", "dna_ids", dna, "dna_id")
    chains = dna.select("dna_id", F.explode(F.array_distinct("chain_ids")).alias("chain_id")).where(
        F.col("chain_id").isNotNull())
    rows = proc_dna.join(chains, "dna_id").join(procs.select("process_id", "allow_ids"), "process_id").select(
        "process_id", "chain_id", "allow_ids").distinct()
    ents = tables["entity"].select(F.col("id").alias("entity_id"), F.col("vh").alias("_vh"))
    cond = (rows["chain_id"] == ents["_vh"]) & (
        (F.size(rows["allow_ids"]) == 0) | F.array_contains(rows["allow_ids"], ents["entity_id"]))
    return rows.join(ents, cond, "left").select("process_id", "chain_id", "entity_id").distinct()
