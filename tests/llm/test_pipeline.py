"""The corpus pipeline on documents made up for the test, whose columns are named like those of its stages."""

import random

from pyspark.sql import functions as F


def test_documents_keep_their_columns(spark, tmp_path):
    import corpus_pipeline

    pick = random.Random(1)
    speech = {"xa": ["kala", "mano", "tiri", "sola", "pema", "rulo"], "xb": ["grosch", "twelft", "krump", "schlink", "dworf", "plotz"]}
    texts = [(" ".join(pick.choices(speech[x], k=60)), x) for i in range(40) for x in [("xa", "xb")[i % 2]]]
    texts += [texts[0], (None, "xa"), ("", None)]
    names = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words int, rejected int, passages int, goes int"
    rows = [(i, t, lang, "s", len(t or ""), 0.123, 7, 8, 9, 10) for i, (t, lang) in enumerate(texts)]
    docs = spark.createDataFrame(rows, names)
    spark.createDataFrame([("b", texts[5][0])], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == [c.split()[0] for c in names.split(", ")]
        counts.append(docs.count())
    assert docs.where("score = 0.123 and n_words = 7 and rejected = 8 and passages = 9 and goes = 10").count() == counts[-1]
    kept = {r.doc_id: r.text for r in docs.where(F.col("text") != "").collect()}
    assert 5 not in kept and 40 not in kept and all(kept[i] == texts[i][0] for i in kept) and len(kept) == 39
