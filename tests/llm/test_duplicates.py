import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from adpulse.llm import simhash
from adpulse.llm.components import connected, forest
from adpulse.llm.exact_dedup import directory, exact_duplicates


def majority_bits(text):
    """The fingerprint written out plainly."""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_groups_equal_brute_force(documents, texts):
    rows = [r for r in simhash.near_duplicate_groups(documents).collect() if r.doc_id is not None and r.doc_id < 900]
    bits = {i: majority_bits(t) for i, t in enumerate(texts)}
    pairs = [(a, b) for a in bits for b in range(a) if (bits[a] ^ bits[b]).bit_count() <= 3]
    want = components(bits, pairs)
    assert {(r.doc_id, r.bits % (1 << 64), r.component_id) for r in rows} == {(i, bits[i], want[i]) for i in bits}


def test_one_row_of_each_group_stays(documents):
    groups = simhash.near_duplicate_groups(documents).collect()
    kept = simhash.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids, key=str) == sorted({r.component_id for r in groups}, key=str)


@pytest.mark.parametrize("block", [7, 10_000])
def test_no_link_is_lost_in_a_dense_cluster(spark, block):
    """Chains of fingerprints up to three bits apart, in crowded and in split cells."""
    rng = np.random.default_rng(1)
    values = [int(rng.integers(0, 1 << 63))]
    for _ in range(150):
        flips = rng.choice(64, rng.integers(1, 6), replace=False)
        values.append(values[rng.integers(0, len(values))] ^ int(sum(1 << int(f) for f in flips)))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    near = [(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3]
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "bits long"), 3, block).collect()
    assert components(values, near) == components(values, [(r.a, r.b) for r in found])


def test_manhattan_distance_never_exceeds_the_bits_that_differ(spark):
    rng = np.random.default_rng(2)
    a = rng.integers(0, 1 << 63, 500)
    b = a ^ (np.int64(1) << rng.integers(0, 63, 500)) ^ (np.int64(1) << rng.integers(0, 63, 500))
    rows = spark.createDataFrame([(int(x), int(y)) for x, y in zip(a, b)], "a long, b long")
    for r in rows.select("a", "b", simhash.segment_counts(rows.a).alias("p"), simhash.segment_counts(rows.b).alias("q")).collect():
        fields = [(r.p >> s & 3, r.q >> s & 3) for s in range(0, 64, 2)]
        assert [p for p, _ in fields] == [(r.a >> s & 3).bit_count() for s in range(0, 64, 2)]
        assert sum(abs(p - q) for p, q in fields) <= ((r.a ^ r.b) % (1 << 64)).bit_count()


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 501), (600, 600)]
    roots = {r.node: r.root for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 201)}, 501: 500}
    assert sorted(map(tuple, forest(np.array(chain[:3], np.uint64)).tolist())) == [(1, 0), (2, 0), (3, 0)]


def test_exact_duplicates_equal_brute_force(documents, texts):
    rows = [r for r in exact_duplicates(documents, bucket_rows=9, most_bits=6).collect() if r.doc_id is not None and r.doc_id < 900]
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    groups = defaultdict(list)
    for i, t in enumerate(plain):
        groups[t].append(i)
    for r in rows:
        group = groups[plain[r.doc_id]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        assert (r.keep_id, r.kept) == (keep, r.doc_id == keep)
        assert r.group_size == len(group) + (1 in group)  # row 1 stands twice in the table
    assert len(rows) == len(texts) + 1


def test_directory_splits_only_overfull_buckets():
    assert directory({0: 3, 1: 3, 7: 1}, 4, 3) == [(0, 1), (1, 1), (2, 2), (4, 4)]
    assert directory({5: 100}, 4, 3) == [(0, 4), (4, 1), (5, 1), (6, 2)]
    assert directory({}, 4, 3) == [(0, 8)]


def test_nothing_in_nothing_out(no_documents):
    assert simhash.near_duplicate_groups(no_documents).count() == 0
    assert simhash.without_near_duplicates(no_documents).count() == 0
    assert exact_duplicates(no_documents).count() == 0
