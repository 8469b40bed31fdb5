from collections import Counter, defaultdict

from adpulse.llm.mixing import mixed, mixture_copies
from adpulse.llm.sharding import interleaved_shards


def test_shards_are_equal_gapless_and_hold_the_mixture(documents):
    rows = interleaved_shards(documents, 4, band_bits=3).collect()
    assert len(rows) == documents.count()
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        sources[r.source][r.shard] += 1
    assert sorted(slots) == [0, 1, 2, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for counts in sources.values():
        assert max(counts[s] for s in range(4)) - min(counts[s] for s in range(4)) <= 2


def test_shards_do_not_depend_on_partitioning_and_keep_other_columns(documents):
    placed = lambda df: sorted((str(r.doc_id), str(r.text), r.shard, r.slot) for r in interleaved_shards(df, 4).collect())
    assert placed(documents) == placed(documents.coalesce(1))
    assert interleaved_shards(documents).columns == [c for c in documents.columns if c != "shard"] + ["shard", "slot"]


def test_more_shards_than_rows(documents):
    rows = interleaved_shards(documents.limit(3), 8).collect()
    assert len({r.shard for r in rows}) == 3 and {r.slot for r in rows} == {0}


def test_mixture_meets_hand_computed_targets(spark):
    # Ten one-word documents of each source; 45 words are asked for.  By weights 5, 2, 1 source a
    # would get 28 and stops at 20; b and c share 25 as 2 to 1: 16.67 and 8.33.
    rows = [(i, "word", source) for i, source in enumerate(["a", "b", None] * 10)]
    counted = mixture_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    target = {r.source: round(r.target, 2) for r in counted}
    assert target == {"a": 20, "b": 16.67, None: 8.33}
    taken = Counter()
    for r in counted:
        taken[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 2
    assert all(abs(taken[s] - target[s]) < 1 for s in target)


def test_taken_words_stay_within_one_document_of_the_target(documents):
    rows = mixture_copies(documents.where("length(text) < 10000"), seed=3).collect()
    taken, longest, target = Counter(), Counter(), {}
    for r in rows:
        taken[r.source] += r.copies * r.size
        longest[r.source] = max(longest[r.source], r.size)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1.5 * longest[s] for s in target)


def test_small_sources_with_uneven_documents_come_near_their_targets(spark):
    """Thirty documents a source, the longest a fifth of it; each source ends within a few short documents."""
    sizes = [200, 150, 120, 90, 70, 60, 50, 40, 30, 25] + list(range(20, 0, -1))
    rows = [(100 * s + i, "w " * n, f"s{s}") for s in range(9) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in (1, 2, 3):
        taken, target = Counter(), {}
        for r in mixture_copies(docs, seed=seed).collect():
            assert 0 <= r.copies <= 2
            taken[r.source] += r.copies * r.size
            target[r.source] = r.target
        assert all(abs(taken[s] / target[s] - 1) < 0.03 for s in target), (taken, target)


def test_mixed_repeats_whole_rows(documents):
    counted = mixture_copies(documents).collect()
    got = Counter((r.doc_id, r.text, r.size) for r in mixed(documents).collect())
    want = Counter()
    for r in counted:
        want[r.doc_id, r.text] += r.copies
    assert {k[:2]: n for k, n in got.items()} == {k: n for k, n in want.items() if n}
    assert mixed(documents).columns == documents.columns


def test_nothing_in_nothing_out(no_documents):
    assert interleaved_shards(no_documents).count() == 0
    assert mixture_copies(no_documents).count() == 0
    assert mixed(no_documents).count() == 0
