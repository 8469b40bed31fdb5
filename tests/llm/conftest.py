import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, size string, row string, hash string"
SYLLABLES = ["ba", "do", "ki", "lu", "mer", "ton", "vi", "sha", "é", "ße"]


def words(rng, count):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: ordinary, empty, null, spaces only, very long, and copies."""
    rng = random.Random(5)
    plain = [words(rng, rng.randint(1, 120)) for _ in range(120)]
    return [*plain, *plain[:15], plain[0].replace(" ", "\n "), "", None, " \t\n", "x", words(rng, 30_000)]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as documents with a hot source, a null source, a repeated row, a null key and clashing columns."""
    rows = [(i, t, "en", "hot" if i % 3 else f"s{i % 5}", 1, "a", "b", "c", "d") for i, t in enumerate(texts)]
    rows += [rows[1], (None, "no key", None, None, None, None, None, None, None), (900, "no source", "en", None, 1, "a", "b", "c", "d")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
