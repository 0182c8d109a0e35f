import random

import numpy as np
from pyspark.sql import functions as F

from curbtrace.llm.quality_classifier import held_out, scored
from curbtrace.llm.toxicity import fit, severity
from tests.llm.texts import ODD, documents, prose


def test_quality_on_held_out_documents(spark):
    rng = random.Random(4)
    good = [rng.random() < 0.8 for _ in range(900)]
    texts = [prose(k, rng.randrange(5, 60)) if g else "!! ".join(prose(k, 30).upper().split()) for k, g in enumerate(good)] + ODD
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(g)) for k, g in enumerate(good)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in scored(docs, labels, keep=("lang",)).withColumn("held", held_out("doc_id")).collect()}
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    unseen = [k for k in range(900) if found[k].held]
    assert 150 < len(unseen) < 300
    assert np.mean([(found[k].score >= 0.7) == good[k] for k in unseen]) > 0.97


def test_quality_of_scripts_without_labels(spark):
    """Ordinary sentences in scripts that no labelled document has, and the same with made-up signs and repetitions."""
    sentences = [
        "The government announced new measures for small businesses yesterday. The programme starts in January and reaches a thousand companies.",
        "Правительство объявило о новых мерах поддержки малого бизнеса. Программа начнёт действовать с января и затронет тысячу предприятий.",
        "Η κυβέρνηση ανακοίνωσε χθες νέα μέτρα για τις μικρές επιχειρήσεις. Το πρόγραμμα θα ξεκινήσει τον Ιανουάριο σε όλη τη χώρα.",
        "政府昨天宣布了支持小企业的新措施。部长表示，该计划将于一月开始实施，涉及全国一千多家企业。",
        "सरकार ने कल छोटे व्यवसायों की सहायता के लिए नए उपायों की घोषणा की। यह कार्यक्रम जनवरी में शुरू होगा।",
    ]
    spoilt = ["!! ".join(s.split() * 3) + "!!" for s in sentences[:3]]
    good = [k % 5 > 0 for k in range(900)]
    texts = [f"{prose(k, 30).capitalize()}. {prose(k + 1000, 20).capitalize()}." if g else "!! ".join((prose(k, 30) if k % 2 else prose(k, 30).upper()).split()) for k, g in enumerate(good)]
    labels = spark.createDataFrame([(k, int(g)) for k, g in enumerate(good)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in scored(documents(spark, texts + sentences + spoilt), labels).collect()}
    assert all(found[900 + k] >= 0.7 for k in range(1, 5)), found
    assert all(found[905 + k] < 0.7 for k in range(3))


def test_quality_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(r.score > 0.99 for r in scored(documents(spark, ODD), none).collect())
    assert scored(documents(spark, []), none).count() == 0


def test_severity_of_unseen_documents(spark):
    rng = random.Random(5)
    # Made-up insults stand for toxic language.
    texts, grades = [], []
    for k in range(1800):
        found, grade = prose(k, 40).split(), rng.choice([0, 0, 0, 1, 2])
        for _ in range(3):
            found.insert(rng.randrange(40), ["", rng.choice(["grumbler", "nitwit"]), rng.choice(["blaggard", "vermin"])][grade])
        texts.append(" ".join(found))
        grades.append(grade)
    known = spark.createDataFrame([(k, g) for k, g in enumerate(grades[:1500])], "doc_id long, grade int")
    found = {r.doc_id: r for r in severity(documents(spark, texts + ODD), known).collect()}
    assert np.mean([found[k].grade == grades[k] for k in range(1500, 1800)]) > 0.95
    means = [np.mean([found[k].expected_severity for k in range(1500, 1800) if grades[k] == g]) for g in range(3)]
    assert means[0] < 0.3 < means[1] < 1.5 < means[2]
    marks = known.select("doc_id", F.least("grade", F.lit(1)).alias("grade"))
    marked = {r.doc_id: r.toxic for r in severity(documents(spark, texts), marks).collect()}
    assert np.mean([marked[k] == (grades[k] > 0) for k in range(1500, 1800)]) > 0.97


def test_severity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert not any(r.toxic for r in severity(documents(spark, ODD), none).collect())
    assert severity(documents(spark, []), none).count() == 0


def test_thresholds_share_their_weights():
    texts = [np.array([g]) for g in (1, 2, 3)] * 30
    model = fit(texts, np.array([0, 1, 2] * 30), np.ones(90))
    assert model.weights[1] < model.weights[2] < model.weights[3] and model.thresholds[0] < model.thresholds[1]
