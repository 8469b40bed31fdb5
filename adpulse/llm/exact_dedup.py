"""Exact duplicates, through an extendible-hash index on shared files.

Each text has a 64-bit hash.  A directory maps the leading bits of the hash to
buckets: it starts with one bucket, and an overfull bucket is split by one more
bit, which doubles the directory where the bucket already used all of its bits.
Texts of equal hash are compared byte by byte; rows of one text are summed up
before they are sent, so a text that fills a third of the corpus travels once per
task.  The owner of a bucket then chains the different texts of each hash and
stores them, sorted by hash, in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import stored

#: Distinct hashes that one bucket holds before it is split.
BUCKET_ROWS = 50_000
#: The directory stops doubling at 2**MOST_BITS entries; the driver holds one number for each.
MOST_BITS = 14
WHITE_SPACE = " \t\n\x0b\x0c\r"


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; a null text is empty."""
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character))
    return F.coalesce(text, F.lit(""))


def directory(counts: dict[int, int], bucket_rows: int, most_bits: int) -> list[tuple[int, int]]:
    """Buckets as (first slot, slots) over 2**most_bits slots, from the rows per slot."""
    sums = [0]
    for slot in range(1 << most_bits):
        sums.append(sums[-1] + counts.get(slot, 0))
    done, open_buckets = [], [(0, 1 << most_bits)]
    while open_buckets:
        first, slots = open_buckets.pop()
        if slots > 1 and sums[first + slots] - sums[first] > bucket_rows:
            open_buckets += [(first, slots // 2), (first + slots // 2, slots // 2)]
        else:
            done.append((first, slots))
    return sorted(done)


def _slot(most_bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - most_bits)


def store_index(texts: DataFrame, owners: DataFrame, most_bits: int) -> DataFrame:
    """The stored index: rows (bucket, hash, text_sha256, keep, group_size), one for each distinct text.

    ``texts`` has (hash, squeezed, chars, doc_id); ``owners`` maps slots to buckets.
    """
    # Spark's hash aggregate finds a text by its hash and compares the bytes of what collides.
    copies = texts.groupBy("hash", "squeezed", "chars").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
    first = F.min(F.struct((-F.col("chars")).alias("shortfall"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    chains = (
        copies.select("hash", F.sha2("squeezed", 256).alias("text_sha256"), "chars", "doc_id", "rows", _slot(most_bits).alias("slot"))
        .join(F.broadcast(owners), "slot")  # 2**most_bits rows at most
        .repartition("bucket")
        .groupBy("bucket", "hash", "text_sha256")
        .agg(first.alias("keep"), F.sum("rows").alias("group_size"))
        .sortWithinPartitions("bucket", "hash", "text_sha256")
    )
    return stored(chains, "text-index")


def exact_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_rows: int = BUCKET_ROWS, most_bits: int = MOST_BITS
) -> DataFrame:
    """Rows (doc_id, keep_id, group_size, kept, text_sha256), one for each row of ``docs``.

    Texts are equal when they match without ASCII white space; null counts as
    empty.  Of equal texts the longest original stays, then the smallest key; if
    rows repeat that key and length, each is marked as kept.  A null key stays
    only where no longer text or other key can; then ``keep_id`` is null.
    """
    measured = docs.select(
        F.col(key).alias("doc_id"), squeezed(F.col(text)).alias("squeezed"), F.coalesce(F.length(text), F.lit(0)).alias("chars")
    ).withColumn("hash", F.xxhash64("squeezed"))
    entries = stored(measured.select("doc_id", "chars", "hash", F.sha2("squeezed", 256).alias("text_sha256")), "text-entries")
    filled = entries.groupBy("hash").agg(F.count("*")).groupBy(_slot(most_bits).alias("slot")).agg(F.count("*").alias("hashes"))
    buckets = directory({r["slot"]: r["hashes"] for r in filled.collect()}, bucket_rows, most_bits)  # 2**most_bits rows at most
    slots = [(slot, bucket) for bucket, (first, size) in enumerate(buckets) for slot in range(first, first + size)]
    owners = docs.sparkSession.createDataFrame(slots, "slot long, bucket int")
    index = store_index(measured, owners, most_bits).drop("bucket")
    return entries.join(index, ["hash", "text_sha256"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("chars") == -F.col("keep.shortfall"))).alias("kept"),
        "text_sha256",
    )
