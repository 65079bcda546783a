import numpy as np
from made_up import words

from fabyield.llm import quality
from fabyield.llm.tables import in_fold


def poor(k):
    """Made-up junk: shouting, symbols, or one word over and over."""
    text = words(k, 60)
    return [text.upper().replace(" ", "!! "), text.replace(" ", "%%% "), " ".join(w for w in text.split()[:5] for _ in range(12))][k % 3]


def test_held_out_accuracy_and_filter(spark, make_docs):
    docs = make_docs({k: poor(k) if k % 4 == 0 else words(k, 60) for k in range(800)})
    labels = spark.createDataFrame([(k, int(k % 4 != 0), 0) for k in range(800)], "doc_id long, quality int, toxic int")
    model = quality.fit_on_labels(docs, labels)
    held = quality.score(docs, model).where(in_fold("doc_id", quality.FOLDS, quality.HELD_OUT)).collect()
    right = [(r["score"] >= quality.THRESHOLD) == (r["doc_id"] % 4 != 0) for r in held]
    assert len(held) > 100 and np.mean(right) > 0.97
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and 590 <= kept.count() <= 620


def test_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0), (4, 0), (4, 1), (9, 1), (999, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        rows = quality.score(odd_docs, quality.fit_on_labels(odd_docs, known)).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert quality.keep_good(odd_docs.limit(0), labels).count() == 0
