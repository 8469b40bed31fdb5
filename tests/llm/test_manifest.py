import hashlib

from pyspark.sql import functions as F

from adpulse.llm.manifest import folded, row_digest, sibling_digests, with_proofs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    values = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root, and for each node its siblings from the bottom up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for node, place in enumerate(at):
            first = place // 3 * 3
            siblings[node].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 3])))
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        at = [place // 3 for place in at]
    return nodes[0], siblings


def test_proofs_equal_a_plain_tree(documents):
    sources = {}
    for row in documents.collect():
        sources.setdefault(row.source, []).append((row.doc_id is not None, row.doc_id or 0, plain_leaf(row)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for *_, leaf in sorted(sources[s])]) for s in order}
    root, last = plain_tree([trees[s][0] for s in order])
    want = []
    for source, steps in zip(order, last):
        for (_, _, leaf), path in zip(sorted(sources[source]), trees[source][1]):
            want.append((leaf, trees[source][0], root, "".join(a + b for a, b in path + steps)))

    proven = with_proofs(documents, keep=["shard"])
    assert proven.columns == ["doc_id", "shard", "leaf", "subroot", "root", "path"]
    got = proven.select("leaf", "subroot", "root", sibling_digests(F.col("path")), folded(F.col("leaf"), F.col("path")).alias("again")).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(want)
    assert {r.again for r in got} == {root}


def test_a_changed_text_no_longer_leads_to_the_root(documents):
    changed = documents.withColumn("text", F.concat("text", F.lit("!"))).withColumn("new", row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]))
    proven = with_proofs(documents.withColumn("new", F.lit("x"))).select("doc_id", "path", "root")
    joined = proven.join(changed.where("text is not null").select("doc_id", "new").distinct(), "doc_id")
    assert joined.where(folded(F.col("new"), F.col("path")) == F.col("root")).count() == 0 < joined.count()


def test_one_row_is_its_own_root_and_none_give_none(documents, no_documents):
    row = with_proofs(documents.where("doc_id = 3")).first()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert with_proofs(no_documents).count() == 0
