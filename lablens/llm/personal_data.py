"""Find personal data in texts: patterns propose, checksums confirm, context adjusts.

Everything runs as built-in column functions. A pattern proposes spans; a
validator (value range, digit count, Luhn or mod-97 checksum) confirms or
drops them; words close to a span raise its score. A span is reported when its
score reaches ``THRESHOLD``: kinds with a strict pattern reach it alone, kinds
that look like ordinary numbers need a context word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
#: What a context word adds to a score.
CONTEXT_BONUS = 0.3
#: Characters looked at before and after a span.
CONTEXT_CHARS = 40
#: Texts are cut into pieces of so many characters, so that reading near a position doesn't start at the text's beginning.
PIECE_CHARS = 256
#: Findings that are gathered before they are added to the rest.
BLOCK_ITEMS = 128
#: Characters of the shortest account numbers in use (Norway).
SHORTEST_IBAN = 15


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    numbers = F.split(F.reverse(digits), "")
    total = F.aggregate(
        F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d.cast("int"))
                    .otherwise(F.element_at(F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]), d.cast("int") + 1))),
        F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0)))
    return total % 10 == 0


def mod97_valid(code: Column) -> Column:
    """Whether an account number (IBAN) leaves remainder 1 modulo 97."""
    plain = F.upper(F.regexp_replace(code, " ", ""))
    turned = F.concat(plain.substr(F.lit(5), F.length(plain)), plain.substr(F.lit(1), F.lit(4)))
    rest = F.aggregate(
        F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0),
        lambda a, c: F.when(c.rlike("[0-9]"), (a * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97)
        .otherwise((a * 100 + F.ascii(c) - 55) % 97))
    return rest == 1


def _account_number(found: Column) -> Column:
    """The longest valid account number that a span begins with, or else the span.

    Capital words after a number look like more groups of it, so groups are left out from the end.
    """
    groups = F.split(found, " ")
    shorter = F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda i: F.array_join(F.slice(groups, 1, i), " "))
    long_enough = F.filter(shorter, lambda s: F.length(F.regexp_replace(s, " ", "")) >= SHORTEST_IBAN)
    return F.coalesce(F.get(F.filter(long_enough, mod97_valid), F.lit(0)), found)


def _ip_valid(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda p: F.coalesce(p.try_cast("bigint") <= 255, F.lit(False)))


def _card_valid(found: Column) -> Column:
    digits = _digits(found)
    return F.length(digits).between(14, 19) & luhn_valid(digits)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a character without which the pattern can't match. ``prior``
    is the score of a span that its validator confirms. Patterns use
    possessive repeats and start only where a run of their first characters
    starts (or where the last match ended), so they read each text once.
    A pattern that must not swallow the start of the next span looks ahead: its
    first group is the span, and the match itself takes only ``step`` characters.
    ``trim`` shortens a span that took in words after it.
    """

    name: str
    pattern: str
    prior: float
    words: str
    valid: Callable[[Column], Column] | None = None
    hint: str | None = None
    step: int | None = None
    trim: Callable[[Column], Column] | None = None


KINDS = [
    Kind("email",
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.7, "mail|contact|write to", hint="@"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|host|login", _ip_valid, "."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", 0.6, "card|visa|credit|debit|payment", _card_valid),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax",
         lambda s: F.length(_digits(s)).between(10, 15), "+"),
    Kind("iban", r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9]))[A-Z]{2}[0-9]{2}",
         0.6, "iban|account|bank|transfer", mod97_valid, step=4, trim=_account_number),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"\bssn\b|social security|tax", None, "-"),
]


def _gather(items: str, start: dict[str, int], out_type: str, step: Callable[[Column, Column], tuple[dict, Column]]) -> Column:
    """Walk over an array column with a running state and gather what each adds: ``step`` gives the new state and an array.

    Appending copies an array, so items are walked in blocks and only whole
    blocks are appended to the result: its cost stays in line with its length.
    """
    def state(values: dict, out: Column) -> Column:
        return F.struct(*(v.alias(k) for k, v in values.items()), out.alias("out"))

    def one(now: Column, item: Column) -> Column:
        values, added = step(now, item)
        return state(values, F.concat(now["out"], added))

    def block(now: Column, some: Column) -> Column:
        kept = {k: now[k] for k in start}
        return F.aggregate(some, state(kept, F.expr(f"cast(array() as {out_type})")), one, lambda end: state(
            {k: end[k] for k in start}, F.array_append(now["out"], end["out"])))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK_ITEMS).cast("int")),
                         lambda i: F.slice(items, i * BLOCK_ITEMS + 1, BLOCK_ITEMS))
    begin = state({k: F.lit(v) for k, v in start.items()}, F.expr(f"cast(array() as array<{out_type}>)"))
    return F.flatten(F.aggregate(blocks, begin, block, lambda end: end["out"]))


def _matches(text: Column, kind: Kind) -> Column:
    """Each match of a kind's pattern with the text between it and the match before."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.step else 0))
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("hit"))
    some = F.size(found) > 0
    if kind.hint:
        some = F.contains(text, F.lit(kind.hint)) & some
    return F.when(some, F.filter(pairs, lambda pair: pair["hit"].isNotNull())).otherwise(
        F.expr("cast(array() as array<struct<gap:string,hit:string>>)"))


def _spans(matches: str, kind: Kind, rank: int) -> Column:
    """The matches as spans: adding up the lengths of gaps and matches gives each its position."""

    def step(state: Column, pair: Column) -> tuple[dict, Column]:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), pair["hit"].alias("found"))
        return {"at": start + kind.step if kind.step else end}, F.array(span)

    return _gather(matches, {"at": 0}, "array<struct<start:int,rank:int,end:int,found:string>>", step)


def _near(pieces: Column, start: Column, end: Column) -> Column:
    """The characters within ``CONTEXT_CHARS`` of a span, in lower case."""
    begin = F.greatest(start - CONTEXT_CHARS, F.lit(0))

    def read(at: Column, chars: Column) -> Column:
        first = F.floor(at / PIECE_CHARS).cast("int")
        both = F.concat(F.coalesce(F.get(pieces, first), F.lit("")), F.coalesce(F.get(pieces, first + 1), F.lit("")))
        return both.substr(at - first * PIECE_CHARS + 1, chars)

    return F.lower(F.concat(read(begin, start - begin), F.lit(" "), read(end, F.lit(CONTEXT_CHARS))))


def _confirmed(pieces: Column, spans: Column, kind: Kind) -> Column:
    """The spans that their validator confirms, each with whether a context word is near."""
    if kind.trim:
        spans = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), (
            s["start"] + F.length(kind.trim(s["found"]))).alias("end"), kind.trim(s["found"]).alias("found")))
    if kind.valid:
        spans = F.filter(spans, lambda s: kind.valid(s["found"]))
    return F.transform(spans, lambda s: F.struct(s.alias("at"), _near(pieces, s["start"], s["end"]).rlike(kind.words).alias("word")))


def _scored(confirmed: str, kind: Kind) -> Column:
    """The spans whose score suffices.

    A context word also counts for the spans that follow in a list: each
    passes it on to the next one within ``CONTEXT_CHARS``.
    """

    def step(state: Column, item: Column) -> tuple[dict, Column]:
        s = item["at"]
        apart = s["start"] >= state["at"]
        told = item["word"] | (s["start"] - state["told"] <= CONTEXT_CHARS)
        span = F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), s["found"].alias("found"),
                        F.when(told, kind.prior + CONTEXT_BONUS).otherwise(F.lit(kind.prior)).alias("score"))
        return ({"at": F.when(apart, s["end"]).otherwise(state["at"]),
                 "told": F.when(apart & told, s["end"]).otherwise(state["told"])},
                F.filter(F.array(span), lambda made: apart & (made["score"] >= THRESHOLD)))

    return _gather(confirmed, {"at": 0, "told": -CONTEXT_CHARS - 1},
                   "array<struct<start:int,rank:int,end:int,kind:string,found:string,score:double>>", step)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every span of personal data in each whole text.

    Returns one row per input row: ``doc_id`` and ``findings``, an array of
    (start, rank, end, kind, found, score) ordered by start, then by the order
    of ``KINDS``. Positions count code points from 0, the end is exclusive.
    Spans of one kind don't overlap; spans of two kinds may. NULL and empty
    texts have no findings; repeated rows stay repeated; other columns are
    ignored; an empty table gives an empty result.
    """
    names = [k.name for k in KINDS]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = rows.select("doc_id", "_text", *(_matches(F.col("_text"), k).alias(k.name) for k in KINDS))
    pieces = F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    rows = rows.select("doc_id", F.when(reduce(or_, (F.size(k) > 0 for k in names)), pieces).alias("_pieces"),
                       *(_spans(k.name, k, i).alias(k.name) for i, k in enumerate(KINDS)))
    rows = rows.select("doc_id", *(_confirmed(F.col("_pieces"), F.col(k.name), k).alias(k.name) for k in KINDS))
    rows = rows.select("doc_id", *(_scored(k.name, k).alias(k.name) for k in KINDS))
    return rows.select("doc_id", F.array_sort(F.concat(*names)).alias("findings"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of personal data per document.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the four kinds
    whose pattern and check suffice; ``base_sha256`` fingerprints their
    positions, ``spans`` lists the positions of all kinds, ``max_score`` is
    the strongest finding's score (0 without findings).
    """
    base = ["email", "ip", "card", "phone"]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")

    found = F.col("findings")
    return find_personal_data(docs).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(listed(F.filter(found, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(found).alias("spans"),
        F.coalesce(F.array_max(F.transform(found, lambda s: s["score"])), F.lit(0.0)).alias("max_score"),
    )
