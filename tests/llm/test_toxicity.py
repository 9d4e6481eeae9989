import random

from voltline.llm.toxicity import fit, held_out, toxicity_scores, train, without_toxic

# Invented words that stand for insults in these tests.
INSULTS = ["blorfid", "zwackel"]


def corpus(spark, size=600):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(size):
        words = ["".join(rng.choices("aeinrstlo", k=rng.randint(2, 8))) for _ in range(60)]
        toxic = i % 4 == 0
        if toxic:
            word = rng.choice(INSULTS)
            words[rng.randrange(60)] = rng.choice([word, word[:3] + rng.choice("xq-") + word[3:],
                                                   word.upper(), " ".join(word)])
        docs.append((i, " ".join(words), "clash", 0.5))
        labels.append((i, int(toxic)))
    docs += [(900, None, "", 0.0), (901, "", "", 0.0), (902, "?!", "", 0.0)]
    return (spark.createDataFrame(docs, "doc_id long, text string, id string, score double"),
            spark.createDataFrame(labels + [(None, 1), (5, None)], "doc_id long, toxic int"))


def test_finds_gapped_insults_in_texts_it_has_not_seen(spark):
    docs, labels = corpus(spark)
    machine = fit(docs, labels)
    scores = {r.id: r.score for r in toxicity_scores(docs, machine).collect()}
    unseen = [r.doc_id for r in docs.where(held_out(docs.doc_id)).where("doc_id < 900").collect()]
    right = sum((scores[i] >= 0.5) == (i % 4 == 0) for i in unseen)
    assert right / len(unseen) > 0.95
    assert all(0 <= s <= 1 for s in scores.values()) and max(scores[i] for i in (900, 901, 902)) < 0.5
    kept = without_toxic(docs, machine)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.5}


def test_without_labels_every_text_scores_alike(spark):
    docs, labels = corpus(spark, 8)
    assert len({r.score for r in toxicity_scores(docs, fit(docs, labels.limit(0))).collect()}) == 1
    assert toxicity_scores(docs.limit(0), train([], ["a"])).count() == 0
