import math
import re
from collections import Counter

import pytest

from adpulse.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, queries, most):
    counts = [(key, Counter(plain_terms(text))) for key, text in documents]
    sizes = [sum(c.values()) for _, c in counts]
    number, total = sum(s > 0 for s in sizes), sum(sizes)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in queries:
        weight = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) for t in set(plain_terms(text))}
        scores = []
        for (key, count), size in zip(counts, sizes):
            damping = 10 + 90 * size * number // total
            score = sum(w * (10**9 * count[t] // (1000 * count[t] + 8 * damping)) for t, w in weight.items() if t in count)
            if score:
                scores.append((-score, key is None, key or 0))
        rows += [(item, rank, None if null else key, -score) for rank, (score, null, key) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("bucket, at_once", [(4096, 200_000), (7, 30)])
def test_results_equal_a_plain_search(spark, documents, texts, monkeypatch, bucket, at_once):
    """In one bucket and one block of queries, and in many."""
    monkeypatch.setattr(search, "BUCKET", bucket)
    monkeypatch.setattr(search, "TERMS_AT_ONCE", at_once)
    queries = [(i, texts[i]) for i in range(0, 60, 4)] + [(90, texts[8].upper()), (91, ""), (92, None), (93, "no such term"), (94, "x X x")]
    items = spark.createDataFrame(queries, "item_id long, text string")
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    got = search.best_documents(documents, items, most=5).collect()
    assert sorted(map(tuple, got), key=str) == plain_search(rows, queries, 5)


def test_bounds_drop_buckets_and_rows_that_cannot_reach_the_limit():
    import numpy as np

    # Two vectors over terms 0 to 5: (9, 1, 0, 0, 0, 1) and (0, 0, 5, 5, 5, 5).
    term, impact = np.array([0, 1, 5, 2, 3, 4, 5]), np.array([9, 1, 1, 5, 5, 5, 5])
    bucket = search.Bucket(np.sqrt([83.0, 100.0]), term, impact, np.array([3, 4]))
    every = list(range(6))
    assert [x.tolist() for x in bucket.search(every, 0)] == [[0, 1], [11, 20]]
    assert [x.tolist() for x in bucket.search(every, 20)] == [[1], [20]]
    assert [x.tolist() for x in bucket.search(every, 21)] == [[], []]
    assert [x.tolist() for x in bucket.search([0, 1], 10)] == [[0], [10]]


def test_nothing_in_nothing_out(spark, documents, no_documents):
    items = spark.createDataFrame([(1, "ba do")], "item_id long, text string")
    assert search.best_documents(no_documents, items).count() == 0
    assert search.best_documents(documents, items.limit(0)).count() == 0
