import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from airlake.llm.toxicity import features, hashes_of, toxicity_scores


def test_held_out_accuracy_on_made_up_insults(spark):
    # The insults and all texts are made up for this test.
    rng = random.Random(8)
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows, labels = [], []
    for i in range(1200):
        words = [rng.choice(plain) for _ in range(rng.choice([10, 60, 200]))]
        if toxic := i % 4 == 0:
            for _ in range(2 + len(words) // 40):
                words[rng.randrange(len(words))] = rng.choice(["grimblet", "GRIMBLET!", "snorfwit", "sn0rfwit"])
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic)))
    rows += [(5000, None, 0.1), (None, "", 0.1), (5001, "grimblet " * 20_000, 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, marks, F.col("doc_id") % 5 != 0).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    held = [(i, t) for i, t in labels if i % 5 == 0]
    assert sum(got[i].predicted == t for i, t in held) / len(held) > 0.95
    assert got[5000].predicted == got[None].predicted == 0
    assert {r.score for r in toxicity_scores(docs, marks.limit(0), F.lit(True)).collect()} == {0.0}


def test_marked_words_beside_typographic_signs():
    # made-up insults
    words = sorted(zip(hashes_of(["grimblet", "éfwit"]).tolist(), [2.0, 3.0]))
    lexicon, weights = np.array([h for h, _ in words], np.uint64), np.array([w for _, w in words])
    texts = ["“grimblet” ok", "so—Grimblet…", "«\u00a0Éfwit\u00a0» x", "E\u0301 fwit", "grimbleté", "", None, "¿GRIMBLET?"]
    found = np.expm1(features(pa.array(texts), lexicon, weights)[:, 0]).round().tolist()
    assert found == [1, 1, 1, 0, 0, 0, 0, 1]
