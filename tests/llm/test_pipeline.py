"""The corpus pipeline over small made-up documents."""

import tempfile

import corpus_pipeline
from tests.llm.odd_rows import prose


def _folder(spark, rows, labels):
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect(spark):
    shared, texts = prose(5000, 60), []
    for i in range(120):
        body = " ".join([prose(i, 2)] * 40).upper() if i % 4 == 0 else prose(i, 80)
        texts.append(f"{body}\nSubscribe now" if i % 3 == 0 else body)
    texts += [texts[1], texts[1] + " end", f"{shared} {prose(900, 70)}", f"{prose(901, 70)} {shared}", None, ""]
    rows = [(i, t, "en" if i % 7 else None, "site" if i != 5 else None, len(t or "")) for i, t in enumerate(texts)]
    folder = _folder(spark, rows, [(i, int(i % 4 != 0), 0) for i in range(120)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    good, lines, near, cut = seen.values()
    assert not set(range(0, 120, 4)) & set(good) and set(good) >= {i for i in range(120) if i % 4}
    assert not any("Subscribe" in (t or "") for t in lines.values()) and set(lines) == set(good)
    assert set(lines) - set(near) == {120, 121}
    assert shared in cut[122] and shared not in cut[123] and set(cut) == set(near)
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(cut)


def test_one_of_many_copies_stays(spark):
    copied = [prose(7000 + i, 30) for i in range(4)]
    texts = []
    for i in range(90):
        lines = list(copied) if i % 3 == 0 else [prose(i, 40), prose(-i, 40)]
        if i % 6 == 0:
            lines[i // 6 % 4] += " edited"
        texts.append("\n".join([*lines, "Subscribe now"] if i % 2 else lines))
    texts[1] = "short note\nSubscribe now"
    docs = spark.createDataFrame([(i, t, "site", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n_chars long")
    lines = corpus_pipeline.written(corpus_pipeline.drop_boilerplate(spark, docs, ""), "stage")
    assert {r["doc_id"]: r["text"] for r in lines.collect()} == {
        i: t.replace("\nSubscribe now", "") for i, t in enumerate(texts)}
    near = {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, lines, "").collect()}
    assert near == {i for i in range(90) if i % 3} | {0}


def test_a_line_in_an_eighth_of_a_source_goes(spark):
    texts = [prose(i, 30) + ("\nSubscribe now" if i % 8 == 0 else "") for i in range(80)]
    docs = spark.createDataFrame([(i, t, "site") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_boilerplate(spark, docs, "").collect()}
    assert got == {i: t.replace("\nSubscribe now", "") for i, t in enumerate(texts)}


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, _folder(spark, [], [])).count() == 0
