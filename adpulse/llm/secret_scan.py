"""Secrets in texts, found through a trigram index.

From each rule's regular expression follows a Boolean query: the three-letter
pieces that any match must contain.  The index lists, for each such trigram, the
documents that hold it; intersecting those lists leaves the candidates, and only
on them does the expression itself run.  A rule whose matches need no particular
trigram runs on every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.rows import row_key, whole_row, without

#: Above so many alternatives, a literal part is left out of a rule's query.
MOST_ALTERNATIVES = 64


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` in which ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: Credentials that are known by a name beside them or by their own form.
ASSIGNED = SecretRule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    least=6,
    group=2,
)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]+", least=20)
HEX_RUN = SecretRule("hex", r"[0-9a-f]+", least=24)
CREDENTIALS = (ASSIGNED, ACCESS_KEY, HEX_RUN)

#: Tokens whose issuers give them a fixed prefix.
ISSUED_TOKENS = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", least=39),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]+", least=24),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """The alternatives, each a set of lower-case trigrams, of which every match holds one whole.

    An alternative without trigrams means that the pattern needs a full scan.
    """
    clauses, runs = [], {""}

    def close() -> None:
        options = {frozenset(r[i : i + 3] for i in range(len(r) - 2)) for r in runs}
        if frozenset() not in options:
            clauses.append(options)

    for part in _literal_parts(re._parser.parse(pattern)):
        longer = {a + b for a, b in product(runs, part)} if part else set()
        if longer and len(longer) <= MOST_ALTERNATIVES:
            runs = longer
        else:
            close()
            runs = {""}
    close()
    query = {frozenset()}
    for options in sorted(clauses, key=len):
        if len(query) * len(options) <= MOST_ALTERNATIVES:
            query = {a | b for a, b in product(query, options)}
    return frozenset(a for a in query if not any(b < a for b in query))


def _literal_parts(tree) -> list[set[str] | None]:
    """Per part of a pattern the strings it can be, or None where they are too many to list."""
    parts: list[set[str] | None] = []
    for op, value in tree:
        name = str(op)
        if name == "LITERAL":
            parts.append({chr(value).lower()})
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            parts.append({chr(v).lower() for _, v in value})
        elif name == "SUBPATTERN":
            parts.extend(_literal_parts(value[-1]))
        elif name == "BRANCH":
            strings: set[str] | None = set()
            for option in value[1]:
                whole = {""}
                for part in _literal_parts(option):
                    whole = {a + b for a, b in product(whole, part)} if whole and part else set()
                strings = strings | whole if strings is not None and whole else None
            parts.append(strings)
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = _literal_parts(value[2])
            parts.append(inner[0] | {""} if len(inner) == 1 and inner[0] else None)
        elif name == "AT":
            continue
        else:
            parts.append(None)
    return parts


def trigram_postings(docs: DataFrame, trigrams: Sequence[str], text: str = "text") -> DataFrame:
    """The index: rows (trigram, doc_key) for those of ``trigrams`` that a lower-cased text holds."""
    held = F.filter(F.array(*[F.lit(t) for t in trigrams]), lambda t: F.contains(F.col("lowered"), t))
    return docs.select("doc_key", F.lower(text).alias("lowered")).select("doc_key", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Rows (doc_key, kinds): the rules whose trigram query the document meets."""
    held = F.collect_set("trigram")
    meets = [
        F.when(
            F.expr(
                " or ".join(
                    "(" + " and ".join(f"array_contains(held, '{_quoted(t)}')" for t in sorted(option)) + ")"
                    for option in sorted(trigram_query(rule.pattern), key=sorted)
                )
            ),
            F.lit(rule.kind),
        )
        for rule in rules
    ]
    return (
        postings.groupBy("doc_key")
        .agg(held.alias("held"))
        .select("doc_key", F.array_compact(F.array(*meets)).alias("kinds"))
        .where(F.size("kinds") > 0)
    )


def _quoted(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")


NO_SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"
#: Matches of a text whose positions are summed up together.
BLOCK = 64


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Structs (start, order, kind, end) of the rule's matches, in code points, end exclusive.

    The pieces between the matches, laid end to end with them, give the positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("key"),
    )
    matches = F.filter(found, lambda m: m["size"].isNotNull())
    placed = _with(matches, lambda all_of_them: _positions(all_of_them, lambda m: m["gap"] + m["size"]))
    return F.transform(
        F.filter(placed, lambda p: p["row"]["key"] >= rule.least),
        lambda p: F.struct(
            (p["end"] - p["row"]["size"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), p["end"].alias("end")
        ),
    )


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sum(rows: Column, size: Callable[[Column], Column]) -> Column:
    return F.aggregate(rows, F.lit(0), lambda total, row: total + size(row))


def _positions(rows: Column, size: Callable[[Column], Column]) -> Column:
    """An array of structs (row, end): each row, and the sum of the sizes up to and with it.

    A running sum that gathers its results would copy them at every step.  So rows are
    summed within short blocks, and blocks among each other.
    """
    blocks = F.transform(F.sequence(F.lit(1), F.size(rows) + 1, F.lit(BLOCK)), lambda at: F.slice(rows, at, BLOCK))
    sums = F.transform(blocks, lambda block: F.struct(block.alias("rows"), _sum(block, size).alias("total")))

    def within(block: Column, before: Column) -> Column:
        return F.transform(
            block, lambda row, n: F.struct(row.alias("row"), (before + _sum(F.slice(block, 1, n + 1), size)).alias("end"))
        )

    def among(every: Column) -> Column:
        return F.flatten(
            F.transform(
                every, lambda block, n: _with(_sum(F.slice(every, 1, n), lambda b: b["total"]), lambda before: within(block["rows"], before))
            )
        )

    return _with(sums, among)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = (*CREDENTIALS, *ISSUED_TOKENS), key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``secrets``: an array of structs (start, order, kind, end) sorted by start, then by rule.

    Matches of one rule are leftmost and do not overlap; those of different rules
    may.  Positions count code points, ``end`` is exclusive.  A null text counts
    as empty.  Repeated rows and null keys are scanned like any others.  A column
    named ``secrets`` in the input is replaced.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = [r for r in rules if frozenset() not in queries[r.kind]]
    docs = without(docs, "secrets")
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(whole_row(docs).alias("row"), content.alias("text"), row_key(F.col(key), F.col(text)).alias("doc_key"))
    if indexed:
        trigrams = sorted({t for r in indexed for option in queries[r.kind] for t in option})
        keyed = keyed.join(candidates(trigram_postings(keyed, trigrams), indexed), "doc_key", "left")
    found = []
    for order, rule in enumerate(rules):
        due = F.array_contains("kinds", rule.kind) if rule in indexed else F.col("text").rlike(_least_run(rule))
        found.append(F.when(due, _spans(F.col("text"), rule, order)).otherwise(F.array().cast(NO_SPANS)))
    return keyed.select("row.*", F.array_sort(F.concat(*found)).alias("secrets"))


def _least_run(rule: SecretRule) -> str:
    """A cheap test for a rule that runs on every text: a character class repeated ``least`` times."""
    return f"{rule.pattern[:-1]}{{{rule.least}}}" if re.fullmatch(r"\[[^\]]+\]\+", rule.pattern) else rule.pattern


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
