"""The text operators as jobs over a folder of tables.

Each job takes (spark, folder) and reads ``documents``, ``labels``,
``benchmark``, ``pages`` or ``conversations`` from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (
    chat,
    decontaminate,
    exact_dedup,
    licenses,
    manifest,
    mixing,
    privacy,
    quality,
    search,
    secret_scan,
    sharding,
    simhash,
    urls,
)
from adpulse.llm.secret_scan import spans_text
from adpulse.session import stored
from adpulse.sources.tables import read_table

#: Sites and paths whose pages are taken or left: host, path, verdict.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight training shards with the corpus's own mixture of sources in each, equal in rows."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.interleaved_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def labelled(docs: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Join quality labels to those documents that a model may learn from: four of five."""
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("labelled_id"), "quality")
    return docs.join(labels, F.col("doc_id") == F.col("labelled_id")).where(~held_out())


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id, is kept for testing."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from labelled ones."""
    docs = quality.described(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "statistics")
    docs = stored(docs, "statistics")
    model = quality.fit(labelled(docs, spark, folder))
    return docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("statistics")).alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.REJECT_BELOW).cast("int")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in each document, with their places."""
    docs = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = [r.kind for r in secret_scan.CREDENTIALS]

    def only(*wanted: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*wanted))

    return docs.select(
        "doc_id",
        *[F.size(only(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(spans_text(only(*kinds)), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by rules on its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in each document, with the places of the fixed phrases."""
    found = licenses.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    starts = F.col("licenses.phrase_starts")
    return found.select(
        "doc_id",
        "licenses.n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join("licenses.phrase_labels", ",").alias("base_labels"),
        F.array_join("licenses.labels", ",").alias("labels"),
        "licenses.score",
    )


def conversation_examples(conversations: DataFrame) -> DataFrame:
    """Format conversations as one example per reply, and digest what is read back from them."""
    read = chat.read_examples(chat.reply_examples(conversations))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each set of texts that are equal up to white space."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, one row for each passage in them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mixture takes each document, by its source's target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mixture_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, and words that disclose it, with their places."""
    docs = privacy.find_private(read_table(spark, folder, "documents").select("doc_id", "text"))

    def only(*wanted: str) -> Column:
        return F.filter("private", lambda s: s["kind"].isin(*wanted))

    return docs.select(
        "doc_id",
        *[F.size(only(kind)).cast("long").alias(f"n_{kind}") for kind in privacy.KINDS],
        F.sha2(spans_text(only(*privacy.KINDS)), 256).alias("base_sha256"),
        spans_text(F.col("private")).alias("spans"),
    )


def verified_rows(docs: DataFrame) -> DataFrame:
    """The manifest of ``docs``, and whether each row as received (``received_text``) still leads to its root."""
    fields = [F.col("received_text") if name == "text" else F.col(name) for name in manifest.FIELDS]
    rows = docs.withColumn("received_leaf", manifest.row_digest(*fields))
    root = manifest.folded(F.col("received_leaf"), F.col("path"))
    proven = manifest.with_proofs(rows, keep=["received_leaf"]).withColumn("folded_root", root)
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.sibling_digests(F.col("path")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return search.best_documents(docs, read_table(spark, folder, "benchmark"))
