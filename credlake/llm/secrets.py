"""Find credentials in texts through a trigram inverted index.

A rule is a regular expression. From each one a Boolean query over trigrams is derived: what any
match must contain. The index lists, for the trigrams that the rules need, the documents
that hold them. Intersecting these postings leaves few candidates per rule, and only those are
matched against the expression. A rule without mandatory trigrams, such as a run of hex
digits, reads every text.

Indexing, intersection and matching are DataFrame expressions. Patterns use the syntax that Python and
Java share.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_SPELLINGS = 64
#: Matches that are handled together. What is found grows by a step for each match within a block, and for each block
#: within a text, so a list of very many matches takes time in proportion to its length.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """``group`` of a match must have ``min_length`` characters; else the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


ASSIGNED = Rule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2, min_length=8,
)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]{12,}")
HEX_RUN = Rule("hex", r"[0-9a-f]{32,}")
#: A key runs on to its END line. One that is cut off before it ends with its last base64 line. Line breaks may be
#: written as escapes, and lines may be quoted or indented.
PRIVATE_KEY = Rule(
    "private_key",
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\\[nr]|[^A-Za-z0-9/=]){1,40}+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{32,}+))*+"
    r"""(?:(?:[\r\n]|\\[nr])++[ \t]*+[A-Za-z0-9+/=]++(?![^\r\n\\"']))?)""",
)
#: Rules that every scan holds, and further public credential formats.
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_RUN)
MORE_RULES = (
    PRIVATE_KEY,
    Rule("forge_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

Clause = list[frozenset[str]]


def _spellings(nodes) -> list[str] | None:
    """Every string that a piece of a pattern matches, in lower case; None if there are too many."""
    found = [""]
    for kind, arg in nodes:
        if kind is op.LITERAL:
            more = [chr(arg).lower()]
        elif kind is op.IN and len(arg) <= 5 and all(k is op.LITERAL for k, _ in arg):
            more = [chr(code).lower() for _, code in arg]
        elif kind is op.SUBPATTERN:
            more = _spellings(arg[-1])
        elif kind is op.BRANCH:
            each = [_spellings(branch) for branch in arg[1]]
            more = None if None in each else [s for strings in each for s in strings]
        elif kind is op.MAX_REPEAT and tuple(arg[:2]) == (0, 1):
            once = _spellings(arg[2])
            more = None if once is None else ["", *once]
        else:
            more = None
        if more is None or len(found) * len(more) > MOST_SPELLINGS:
            return None
        found = [a + b for a, b in product(found, more)]
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """What a text must hold, in lower case, for ``pattern`` to match.

    Each clause is a choice of trigram sets: one of them must be there in full. All clauses
    must hold. No clause: nothing is mandatory.
    """
    clauses: list[Clause] = []
    read = [""]

    def close() -> None:
        nonlocal read
        choice = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in read}
        if all(choice):
            clauses.append(sorted((c for c in choice if not any(o < c for o in choice)), key=sorted))
        read = [""]

    def follow(nodes) -> None:
        nonlocal read
        for node in nodes:
            more = _spellings([node])
            if more is not None and len(read) * len(more) <= MOST_SPELLINGS:
                read = [a + b for a, b in product(read, more)]
                continue
            close()
            kind, arg = node
            if kind is op.SUBPATTERN:
                follow(arg[-1])
            elif kind is op.MAX_REPEAT and arg[0] > 0:
                follow(arg[2])
                close()

    follow(regex_parser.parse(pattern))
    close()
    return clauses


def postings(docs: DataFrame, trigrams: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index for ``trigrams``: one row per trigram and document that holds it."""
    lowered = docs.select(F.col(doc_id).alias("doc_id"), F.lower(F.col(text)).alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def _satisfied(clauses: list[Clause], held: str) -> Column:
    true = F.lit(True)
    for clause in clauses:
        one = F.lit(False)
        for trigrams in clause:
            wanted = F.array(*[F.lit(t) for t in sorted(trigrams)])
            one = one | (F.size(F.array_except(wanted, F.col(held))) == 0)
        true = true & one
    return true


def candidates(docs: DataFrame, rules: tuple[Rule, ...], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents whose postings satisfy a rule's trigram query, with the ``kinds`` of those rules."""
    queries = {r.kind: clauses for r in rules if (clauses := trigram_query(r.pattern))}
    trigrams = sorted({t for clauses in queries.values() for c in clauses for option in c for t in option})
    per_doc = postings(docs, trigrams, doc_id, text).groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    kinds = [F.when(_satisfied(clauses, "held"), F.lit(kind)) for kind, clauses in queries.items()]
    return per_doc.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).filter(F.size("kinds") > 0)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it occurs."""
    return F.transform(F.array(value), use)[0]


def _by_block(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Run ``step(at, block)`` over blocks of ``items``; returns the last ``at`` and the array ``found`` of each step.

    A step gives a struct of ``at`` and ``found``.
    """
    kind = F.lit(0), F.ceil(F.size(items) / BLOCK).cast("int") - 1

    def run(state: Column, number: Column) -> Column:
        made = step(state["at"], F.slice(items, number * BLOCK + 1, BLOCK))
        return _bound(made, lambda m: F.struct(m["at"].alias("at"), F.concat(state["found"], F.array(m["found"])).alias("found")))

    return F.aggregate(F.sequence(*kind), start, run)


SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _matches(text: str, rule: Rule, rank: int) -> Column:
    """Spans of a rule's leftmost, non-overlapping matches, in code points."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(F.col(text), rule.pattern, -1), F.length).alias("before"),
        F.transform(F.regexp_extract_all(F.col(text), pattern, F.lit(0)), F.length).alias("whole"),
        F.transform(F.regexp_extract_all(F.col(text), pattern, F.lit(rule.group)), F.length).alias("value"),
    )

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["before"]
        end = start + F.coalesce(part["whole"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = part["value"] >= max(rule.min_length, 1)
        return F.struct(
            end.alias("at"), F.when(kept, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def step(at: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), F.array().cast(SPANS).alias("found")), add)

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("found"))
    return _bound(parts, lambda p: F.flatten(_by_block(p, start, step)["found"]))


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES,
    doc_id: str = "doc_id", text: str = "text", into: str = "secrets",
) -> DataFrame:
    """Add the array column ``into`` of (start, rank, end, kind), ordered by start, then rule.

    Positions are code points, ends exclusive. Each input row gives one row; rows that share an id are
    read one by one. A null or empty text has no spans. All other columns stay as they are; one named
    like ``into`` is replaced.
    """
    found = candidates(docs, rules, doc_id, text).select(F.struct("doc_id").alias("_key"), "kinds")
    rows = docs.select(
        F.struct(F.col(doc_id).alias("doc_id")).alias("_key"),
        F.coalesce(F.col(text), F.lit("")).alias("_text"), F.struct("*").alias("_row"),
    ).join(found, "_key", "left")
    none = F.array().cast(SPANS)
    spans = []
    for rank, rule in enumerate(rules):
        indexed = bool(trigram_query(rule.pattern))
        worth = F.array_contains("kinds", rule.kind) if indexed else F.col("_text").rlike(rule.pattern)
        spans.append(F.when(worth, _matches("_text", rule, rank)).otherwise(none))
    kept = [F.col("_row").getField(c).alias(c) for c in docs.columns if c != into]
    return rows.select(*kept, F.array_sort(F.concat(*spans)).alias(into))


def redact(text: Column, secrets: Column) -> Column:
    """``text`` with each span of ``secrets`` replaced by its kind in angle brackets. ``secrets`` is ordered by start.

    The text is cut into a piece per block of spans first, since finding a position takes time in proportion to it.
    """
    def step(at: Column, block: Column) -> Column:
        upto = F.greatest(at, F.array_max(F.transform(block, lambda s: s["end"])))
        empty = F.struct(at.alias("at"), F.lit("").alias("found"))

        def replace(piece: Column) -> Column:
            def add(state: Column, span: Column) -> Column:
                between = F.substring(piece, state["at"] - at + 1, span["start"] - state["at"])
                mark = F.concat(state["found"], between, F.lit("<"), span["kind"], F.lit(">"))
                return F.struct(
                    F.greatest(state["at"], span["end"]).alias("at"),
                    F.when(span["start"] >= state["at"], mark).otherwise(state["found"]).alias("found"))

            return F.aggregate(block, empty, add)

        return _bound(F.substring(text, at + 1, upto - at), replace)

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("found"))
    clean = _bound(_by_block(secrets, start, step), lambda s: F.concat(
        F.array_join(s["found"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, clean).otherwise(text)
