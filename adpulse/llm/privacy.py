"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by their form.  Words beside them may
disclose them too: a name that stands almost only next to one mail address tells
the address.  How much a word tells is estimated from the whole corpus.  With
IC(e) = -log2 p(e) bits an entity e is worth, a word t gives away
PMI(t, e) = log2 p(e | t) + IC(e) of them; where that share passes a threshold, the
word is treated as personal data as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.rows import row_key, whole_row, without
from adpulse.session import stored

KINDS = ("email", "ip", "card", "phone")
#: The kind of words that disclose one of the above.
LINKED = "linked"

#: Words on each side of an entity that are counted as standing beside it.
NEAR = 5
#: Share of an entity's information that a word may give away.
DISCLOSURE = 0.9
#: A word must stand beside an entity in so many different surroundings.
LEAST_SURROUNDINGS = 3

#: Each possible match is looked at once, whatever the length of a run: runs start
#: only where no character of theirs precedes, and give nothing back.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for match in DOMAIN.finditer(text):
        start = match.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < match.start():
            end = match.end()
            yield start, end


def _in_range(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def entities(text: str) -> list[tuple[int, int, int]]:
    """Personal data as (start, kind's place in ``KINDS``, end), sorted; matches of one kind do not overlap."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text) if all(map(_in_range, m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _masked(text: str, found: list[tuple[int, int, int]]) -> str:
    """The text with its entities blanked out; all other characters keep their places."""
    parts, at = [], 0
    for start, _, end in found:
        if end > at:
            parts += [text[at:start], " " * (end - max(start, at))]
            at = end
    return "".join([*parts, text[at:]])


def mentions(text: str) -> list[dict]:
    """Per entity in the text: a hash of it, the lower-cased words beside it, and a hash of these surroundings.

    The surroundings' hash is the least of the words' hashes, so that copies of a
    passage with a changed word mostly share it.
    """
    found = entities(text)
    if not found:
        return []
    rest = _masked(text, found)
    words = np.fromiter((place for m in WORD.finditer(rest) for place in m.span()), np.int64).reshape(-1, 2)
    nearest = np.searchsorted(words[:, 0], [start for start, _, _ in found])
    seen = {}
    for (start, kind, end), at in zip(found, nearest.tolist()):
        beside = {rest[a:b].lower() for a, b in words[max(at - NEAR, 0) : at + NEAR].tolist()}
        if beside:
            entity = xxhash.xxh64_intdigest(f"{kind}:{text[start:end].lower()}") >> 1
            least = min(xxhash.xxh64_intdigest(w) for w in beside) >> 1
            seen[entity, least] = {"entity": entity, "surroundings": least, "words": sorted(beside)}
    return list(seen.values())


def _mentioned(text: Column) -> Column:
    kind = pa.list_(pa.struct([("entity", pa.int64()), ("surroundings", pa.int64()), ("words", pa.list_(pa.string()))]))

    @F.arrow_udf("array<struct<entity:long,surroundings:long,words:array<string>>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([mentions(t.as_py() or "") for t in batch], kind)

    return found(text)


def disclosing_words(
    docs: DataFrame, near: DataFrame, disclosure: float = DISCLOSURE, surroundings: int = LEAST_SURROUNDINGS, text: str = "text"
) -> DataFrame:
    """Rows (entity, word): words that give away more than ``disclosure`` of an entity's information.

    ``near`` has a row (doc_key, entity, surroundings, word) for each word beside an
    entity.  Probabilities are shares of documents, counted over all of ``docs``.
    """
    beside = (
        near.groupBy("entity", "word", "surroundings")
        .agg(F.count_distinct("doc_key").alias("documents"))
        .groupBy("entity", "word")
        .agg(F.count("*").alias("surroundings"), F.sum("documents").alias("together"))
        .where(F.col("surroundings") >= surroundings)
    )
    beside = stored(beside, "private-words")
    entity = near.select("doc_key", "entity").distinct().groupBy("entity").agg(F.count("*").alias("mentioned"))
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    wanted = beside.select("word").distinct()
    held = docs.select(F.explode(words).alias("word")).join(wanted, "word", "left_semi").groupBy("word").agg(F.count("*").alias("held"))
    bits = -F.log2(F.col("mentioned") / F.lit(max(docs.count(), 1)))
    told = F.log2(F.least(F.col("together") / F.col("held"), F.lit(1.0))) + bits
    return (
        beside.join(held, "word")
        .join(entity, "entity")
        .where((bits > 0) & (told >= disclosure * bits))
        .select("entity", "word")
    )


def _linked_words(docs: DataFrame) -> DataFrame:
    """Rows (doc_key, words): the words of a document that disclose an entity named in it, where there are any."""
    found = docs.select("doc_key", F.explode(_mentioned(F.col("text"))).alias("mention")).select("doc_key", "mention.*")
    near = stored(found, "private-mentions").withColumn("word", F.explode("words")).drop("words")
    return near.join(disclosing_words(docs, near), ["entity", "word"]).groupBy("doc_key").agg(F.collect_set("word").alias("words"))


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("order", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))


def _spans(text: Column, words: Column) -> Column:
    names = (*KINDS, LINKED)

    @F.arrow_udf("array<struct<start:int,order:int,kind:string,end:int>>")
    def spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, linked in batches:
            rows = []
            for value, told in zip(texts, linked):
                content = value.as_py() or ""
                found = entities(content)
                if told := set(told.as_py() or ()):
                    rest = _masked(content, found)
                    found += [(m.start(), len(KINDS), m.end()) for m in WORD.finditer(rest) if m[0].lower() in told]
                    found.sort()
                rows.append([{"start": a, "order": k, "kind": names[k], "end": b} for a, k, b in found])
            yield pa.array(rows, SPANS)

    return spans(text, words)


def find_private(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``private``: an array of structs (start, order, kind, end) sorted by start, then by kind.

    Mail and IP addresses, card and phone numbers are found in every text.  Words
    that disclose one of them, by the counts of the whole corpus, are marked as
    ``linked`` wherever they stand in a document that names it.  Positions count
    code points, ``end`` is exclusive.  A null text counts as empty; repeated rows
    count as documents of their own; an empty table gives an empty table.  A column
    named ``private`` in the input is replaced.
    """
    docs = without(docs, "private")
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(whole_row(docs).alias("row"), content.alias("text"), row_key(F.col(key), F.col(text)).alias("doc_key"))
    linked = stored(_linked_words(keyed), "private-links")
    return keyed.join(linked, "doc_key", "left").select("row.*", _spans(F.col("text"), F.col("words")).alias("private"))


def _general(kind: str, content: str) -> str:
    """What stands in place of personal data: its kind; for a linked word a name or number, or nothing."""
    if kind != LINKED:
        return f"[{kind}]"
    return "[number]" if content.isdigit() else "[name]" if content[:1].isupper() else ""


def sanitised(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with personal data generalised and other disclosing words removed; a null text stays null."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for content, private in zip(texts.to_pylist(), spans.to_pylist()):
            parts, at = [], 0
            for span in private or ():
                if span["start"] >= at:
                    parts += [content[at : span["start"]], _general(span["kind"], content[span["start"] : span["end"]])]
                at = max(at, span["end"])
            rows.append(content if content is None else "".join([*parts, content[at:]]))
        return pa.array(rows, pa.string())

    found = find_private(docs.select(whole_row(docs).alias("row"), F.col(key).alias("key"), F.col(text).alias("text")), "key")
    return found.select("row", replaced(F.col("text"), F.col("private")).alias("text")).select(
        *[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    )
