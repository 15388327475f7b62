"""The insults here are made-up material for the classifier."""
import pickle
import zlib

from attrition.llm.toxicity import document_toxicity, fit, score_toxicity


def test_held_out_labels(spark, data_root):
    base = f"{data_root}/sf0.1"
    rows = document_toxicity(spark, base).collect()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{base}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in rows)
    held = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    caught = [p for y, p in held if y == 1]
    clean = [p for y, p in held if y == 0]
    assert sum(caught) / len(caught) > 0.55 and sum(clean) / len(clean) < 0.04
    german = {r.doc_id for r in spark.read.parquet(f"{base}/documents.parquet").where("lang = 'de'").collect()}
    caught = [r.predicted for r in rows if r.held_out and r.doc_id in german and labels.get(r.doc_id) == 1]
    assert sum(caught) / len(caught) > 0.5


def test_odd_texts_and_few_labels(spark, make_docs):
    words = "one two three four five six seven eight nine ten".split()
    model = fit([f"{w} idiot {w} moron" for w in words], [f"{w} good {w} day" for w in words])
    model = pickle.loads(pickle.dumps(model))
    assert model.score("you idiot moron") > model.score("have a good day")
    docs = make_docs([(1, None), (2, ""), (None, "idiot " * 5000)]).selectExpr("*", "7 AS score")
    rows = score_toxicity(docs, model).collect()
    assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)
    assert 0 <= fit([], []).score("anything") <= 1
