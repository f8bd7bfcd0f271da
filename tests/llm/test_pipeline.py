"""The whole pipeline on a small made-up corpus."""

import random

import corpus_pipeline as pipeline


def test_stages_act_and_keep_clean_documents(spark):
    rng = random.Random(9)

    def text(words):
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))

    copied, passage, item = text(80), text(60), text(30)
    docs = [(i, text(60)) for i in range(400)]
    docs += [(1000, copied), (1001, copied), (1002, copied + " x"), (1003, text(50) + passage), (1004, passage + text(50))]
    docs += [(1005, text(20) + " " + item + " " + text(20)), (1006, None), (1007, "")]
    docs += [(2000 + i, text(40) + " zorkig " + text(40)) for i in range(80)]  # a made-up insult
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    frame = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in docs], columns)
    folder = pipeline.stored(frame.limit(1), "test-tables").inputFiles()[0].rsplit("/", 1)[0]
    labels = [(2000 + i, 1, 1) for i in range(60)] + [(i, 1, 0) for i in range(300)]
    frame.write.parquet(f"{folder}/t/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/t/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/t/benchmark.parquet")
    stages = []
    for name, stage in pipeline.STAGES:
        frame = pipeline.stored(stage(spark, frame, f"{folder}/t"), name)
        stages.append({r.doc_id: r for r in frame.collect()})
    gone = [set(a) - set(b) for a, b in zip([dict(docs), *stages[:-1]], stages, strict=True)]
    assert gone == [{2000 + i for i in range(80)}, {1001, 1002}, set(), {1005}, set()]
    assert passage not in stages[2][1003].text and len(stages[2][1003].text) == stages[2][1003].n_chars == 50 * 6 - 1
    assert stages[2][1006].text is None or stages[2][1006].text == ""
