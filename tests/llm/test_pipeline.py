from collections import Counter

import corpus_pipeline


def test_stages_run_in_turn_over_what_is_left(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, texts = docs.columns, {r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, small)
        assert docs.columns == columns
        assert 0 < docs.count() <= (2 * before if name == "source mixture" else before)
    final = corpus_pipeline.run(spark, small).collect()
    assert {r.text for r in final} <= texts
    sizes = Counter(r.shard for r in final)
    assert max(sizes.values()) - min(sizes[s] for s in range(8)) <= 1
