"""Whether binders, chains and constructs are what they are said to be."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lablens.functions.expressions import ascii_upper
from lablens.functions.predicates import is_false
from lablens.operators.edits import near_texts
from lablens.session import reuse
from lablens.sources.id_lists import parse_ids


def target_names(naming: Column) -> Column:
    """The targets that a name such as 'TGA x TGC' lists, in lower case, each once."""
    names = F.transform(F.split(F.lower(naming), " x "), lambda t: F.trim(t))
    return F.array_distinct(F.filter(names, lambda t: t != ""))


def binder_target_conflicts(entity: DataFrame, variable_chain: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of active binders whose heavy CDR3s are nearly the same and whose targets are all different.

    Near CDR3s are found among distinct texts. Binders join them by groups of
    one CDR3 and one naming, so only pairs that are reported are written out.
    """
    chains = variable_chain.where(is_false("archived") & (F.length("cdr3") > 0)).select(F.col("id").alias("vh"), "cdr3")
    named = F.col("bispecific_target_descriptive_naming")
    binders = reuse(entity.where(is_false("archived")).join(chains, "vh").select(
        F.col("id").alias("binder"), "cdr3", ascii_upper("cdr3").alias("text"), named.alias("targets"),
        target_names(named).alias("names")).where(F.size("names") > 0), "binders")
    near = near_texts(binders, "text", max_edits)
    equal = binders.select(F.col("text").alias("text_a"), F.col("text").alias("text_b"), F.lit(0).alias("edits")).distinct()
    groups = reuse(binders.groupBy("text", "names").agg(F.count("*").alias("binders")), "binder-groups")

    def side(df: DataFrame, letter: str) -> DataFrame:
        return df.select(*(F.col(c).alias(f"{c}_{letter}") for c in df.columns))

    pairs = near.unionByName(equal).join(side(groups.drop("binders"), "a"), "text_a").join(side(groups.drop("binders"), "b"), "text_b")
    once = (F.col("text_a") != F.col("text_b")) | (F.col("names_a") < F.col("names_b"))
    apart = reuse(pairs.where(once & ~F.arrays_overlap("names_a", "names_b")), "conflicting-groups")
    found = apart.join(side(binders, "a"), ["text_a", "names_a"]).join(side(binders, "b"), ["text_b", "names_b"])
    turned = F.col("binder_a") > F.col("binder_b")

    def ordered(name: str) -> list[Column]:
        first, second = F.col(f"{name}_a"), F.col(f"{name}_b")
        return [F.when(turned, second).otherwise(first).alias(f"{name}_a"), F.when(turned, first).otherwise(second).alias(f"{name}_b")]

    return found.select(*ordered("binder"), "edits", *ordered("cdr3"), *ordered("targets"))


def cdr_placement(variable_chain: DataFrame) -> DataFrame:
    """Where each chain's CDRs stand in its full sequence, and the framework regions around them.

    The leftmost placement takes each CDR as early as possible, the rightmost as late
    as possible; every placement lies between them, so there is exactly one if they agree.
    """
    names = ("cdr1", "cdr2", "cdr3")
    chains = variable_chain.select("id", "amino_acids", *(ascii_upper(c).alias(c) for c in names), ascii_upper("amino_acids").alias("text"))

    def places(text: Column, parts: list[Column]) -> list[Column]:
        """Each part's first place after the part before it; 0 from the first missing one on."""
        found, start = [], F.lit(1)
        for part in parts:
            at = F.when(start > 0, F.call_function("locate", part, text, start)).otherwise(0)
            found.append(at)
            start = F.when(at > 0, at + F.length(part)).otherwise(0)
        return found

    first = places(F.col("text"), [F.col(c) for c in names])
    last = places(F.reverse("text"), [F.reverse(c) for c in reversed(names)])[::-1]
    chains = chains.select("*", *(a.alias(f"{c}_start") for c, a in zip(names, first)), *(
        (F.length("text") - z - F.length(c) + 2).alias(f"{c}_last") for c, z in zip(names, last)))
    present = F.least(*(F.coalesce(F.length(c), F.lit(0)) for c in (*names, "text"))) > 0
    several = (F.col("cdr1_start") != F.col("cdr1_last")) | (F.col("cdr2_start") != F.col("cdr2_last")) | (
        F.col("cdr3_start") != F.col("cdr3_last"))
    status = F.when(~present, "incomplete").when(F.col("cdr3_start") == 0, "wrong").when(several, "ambiguous").otherwise("ok")
    ends = [F.lit(1), *(F.col(f"{c}_start") + F.length(c) for c in names)]
    starts = [*(F.col(f"{c}_start") for c in names), F.length("text") + 1]
    frameworks = F.array(*(F.substring("amino_acids", a, b - a) for a, b in zip(ends, starts)))
    ok = F.col("status") == "ok"
    return chains.withColumn("status", status).select(
        F.col("id").alias("chain_id"), "status", *(F.when(ok, F.col(f"{c}_start")).alias(f"{c}_start") for c in names),
        F.when(ok, frameworks).alias("frameworks"))


def repeated_molecules(source_process: DataFrame, expression_dna: DataFrame) -> DataFrame:
    """Processes grouped by the molecule they made, whichever DNA registrations they used.

    A DNA's content is its set of parts and its set of chains; a molecule is the set of its DNAs'
    contents. Both are compared by a hash of their sorted ids.
    """
    def content(ids: Column) -> Column:
        return F.to_json(F.array_sort(F.array_distinct(ids)))

    # Joining texts with NULL gives NULL: a DNA with an unreadable list has no known content.
    dna = expression_dna.select(F.col("id").alias("dna"), F.sha2(F.concat(
        content(parse_ids(F.col("part_subsequences"))), content(parse_ids(F.col("variable_chain_dna_subsequences")))), 256).alias("content"))
    made = source_process.select("id", F.explode(F.array_distinct(parse_ids(F.col("expression_dnas")))).alias("dna"))
    contents = made.join(dna, "dna", "left").groupBy("id").agg(
        F.collect_set("content").alias("contents"), F.bool_and(F.col("content").isNotNull()).alias("known"))
    molecule = F.sha2(F.array_join(F.array_sort("contents"), ","), 256)
    processes = reuse(contents.where("known").select("id", molecule.alias("molecule")).join(
        source_process.select("id", "created_at"), "id"), "process-molecules")
    groups = reuse(processes.groupBy("molecule").agg(
        F.min("id").alias("molecule_id"), F.count("*").alias("processes"), F.min("created_at").alias("first_made_at")), "molecules")
    return processes.join(groups, "molecule").select(F.col("id").alias("process_id"), "molecule_id", "processes", "first_made_at")


def frequent_part_sets(expression_dna: DataFrame, dna_part: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sets of DNA parts that at least ``min_share`` of all constructs with parts contain together.

    ``lift`` compares a set's share with what independent parts would give: above 1 they
    attract each other. A repeated part counts once; unreadable lists hold no parts. The
    number of sets grows with the parts of a construct, not with the number of constructs.
    """
    constructs = reuse(expression_dna.select(
        F.array_distinct(parse_ids(F.col("part_subsequences"))).alias("items")).where(F.size("items") > 0), "construct-parts")
    total = constructs.count()
    found = reuse(FPGrowth(minSupport=min_share).fit(constructs).freqItemsets.select(
        F.array_sort("items").alias("parts"), F.col("freq").alias("constructs")), "part-sets")
    single = found.where(F.size("parts") == 1).select(F.col("parts")[0].alias("id"), (F.col("constructs") / total).alias("alone"))
    members = found.select("parts", "constructs", F.explode("parts").alias("id")).join(single, "id").join(
        dna_part.select("id", "descriptive_name"), "id", "left")
    named = F.array_sort(F.collect_list(F.struct("id", "descriptive_name")))
    return members.groupBy("parts", "constructs").agg(
        named["descriptive_name"].alias("names"), F.product("alone").alias("expected")).select(
        "parts", "names", "constructs", (F.col("constructs") / total).alias("share"),
        (F.col("constructs") / total / F.col("expected")).alias("lift"))
