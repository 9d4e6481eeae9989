"""Documents, labels and benchmark items are made up for the tests."""

import random

import corpus_pipeline

ITEM = "which of these ten quite plain words would ever stand here twice"
DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def test_cuts_keep_replacement_characters_of_the_text(spark):
    shared = "é" + "".join(str(i * i) for i in range(60))  # è starts with the same byte
    docs = [(1, "x" + shared + "é", "en", "s", 1), (2, "own � text " + shared + "è", "en", "s", 1)]
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(docs, DOCS), "")
    assert {r.doc_id: (r.text, r.n_chars) for r in cut.collect()} == {
        1: (docs[0][1], len(docs[0][1])), 2: ("own � text ", 11)}


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeinrstlo", k=rng.randint(2, 8)))
    text = lambda: " ".join(word() for _ in range(120))
    toxic = lambda: " ".join([*(word() for _ in range(60)), "zwackelblorfid", *(word() for _ in range(60))])
    plain = [text() for _ in range(300)]
    docs = [(i, t) for i, t in enumerate(plain)]
    docs += [(1000 + i, toxic()) for i in range(100)]  # labelled ones and, from 1080 on, unlabelled ones
    docs += [(2000, plain[0]), (2001, text() + " " + plain[1][:300] + " é"), (2002, text() + " " + ITEM),
             (2003, None), (None, plain[2]), (None, text()), (2004, text())]
    docs += [docs[-1]] * 2
    name = lambda table: str(tmp_path / f"{table}.parquet")
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in docs], DOCS).write.parquet(name("documents"))
    spark.createDataFrame([("a", ITEM)], "item_id string, text string").write.parquet(name("benchmark"))
    labels = [(i, int(i >= 1000)) for i, _ in docs if i is not None and i < 1080]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(name("labels"))

    table, ids = spark.read.parquet(name("documents")), []
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path)).checkpoint()
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"], stage_name
        ids.append(sorted(r.doc_id for r in table.select("doc_id").collect()))
    clean = {*range(300), 2000, 2001, 2002, 2003, 2004}
    own = [i for i in ids[0] if i < 0]
    assert set(ids[0]) == {*clean, *own} and len(own) == 2 and ids[0].count(2004) == 3
    # Copies go, also those of documents without an id; the smallest id stays.
    assert set(ids[1]) == clean - {2000, 2} | set(own) and len(ids[1]) == len(set(ids[1]))
    assert ids[2] == ids[1] and set(ids[3]) == set(ids[2]) - {2002}
    kept = {r.doc_id: r.text for r in table.collect()}
    assert kept[2001] == docs[401][1].replace(plain[1][:300], "") and kept[2003] == ""
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert out.keys() == kept.keys()
    assert all(r.n_tokens == len(r.tokens) for r in out.values()) and out[2003].decoded == ""
    assert out[5].decoded.replace("</w>", "").replace(" ", "") == plain[5].replace(" ", "")
