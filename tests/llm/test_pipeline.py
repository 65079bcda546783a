import corpus_pipeline
from made_up import words


def test_stages_keep_clean_documents_and_columns(spark, make_docs, scratch):
    passage = words(77, 70)
    texts = {k: words(k, 100) for k in range(300)}
    texts |= {1000 + k: texts[k] for k in range(20)}  # exact copies
    texts |= {2000 + k: f"{words(3000 + k, 80)} {passage}" for k in range(10)}
    texts |= {3000 + k: words(k, 60).upper().replace(" ", "!! ") for k in range(100)}  # made-up junk
    docs = make_docs(texts)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, int(k < 3000)) for k in texts]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = docs
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select("score", "epoch", "epochs", "cut", "_row").distinct().collect()} == {("x",) * 5}
        ids.append({r["doc_id"] for r in kept.select("doc_id").collect()})
    clean = set(range(300)) | {2000 + k for k in range(10)}
    assert len(ids[0] & clean) >= 305 and len([i for i in ids[0] if i >= 3000]) <= 3
    assert not any(1000 <= i < 1020 for i in ids[1]) and ids[2] == ids[1]
    tokens = corpus_pipeline.run(spark, scratch)
    assert tokens.count() > 0 and tokens.where("NOT exact").count() == 0
