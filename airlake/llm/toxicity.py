"""Toxicity scores from boosted trees over a few dense features.

Words that mark toxic texts are learned from labelled documents. Features are how
densely a text uses them, how close they stand to a second person, how many are
disguised, and its capitals and punctuation. Gradient-boosted trees turn these
into a margin, and isotonic regression turns the margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm import textarrays as ta
from airlake.llm.storage import Scratch

# Second-person words of English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta vous votre ti tus usted ustedes vosotros".split()
# Characters that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
NEAR = 5  # words
FEATURES = ["marked", "marked_share", "weight_share", "strongest", "near_person_share", "disguised_share", "capital_share",
            "exclaim_share", "punctuation_share", "log_words"]

IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(65, 91), *range(97, 123), *range(128, 256), *(ord(c) for c in DISGUISES)]] = True
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
PLAIN_VALUES = ta.LOWER_VALUES.copy()
for sign, letter in DISGUISES.items():
    PLAIN_VALUES[ord(sign)] = ta.BYTE_VALUES[ord(letter)]


def plain_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of lower-cased texts, with spaces for typographic signs.

    These are U+0080 to U+00BF without the letters among them, U+2000 to U+2BFF (quotation
    marks, dashes, symbols) and U+3000 to U+303F.
    """
    text, bounds = ta.text_bytes(pc.utf8_lower(column))
    text = np.append(text, np.zeros(2, np.uint8))
    lead, second = text[:-2], text[1:-1]
    two = np.flatnonzero((lead == 0xC2) & ~np.isin(second, (0xAA, 0xB5, 0xBA)))
    three = np.flatnonzero(((lead == 0xE2) & (second < 0xB0)) | ((lead == 0xE3) & (second == 0x80)))
    for at in (two, two + 1, three, three + 1, three + 2):
        text[at] = 32
    return text[:-2], bounds


def hashes_of(words: list[str]) -> np.ndarray:
    text, bounds = ta.text_bytes(pa.array(words, pa.string()))
    return ta.range_hashes(text, bounds[:-1], bounds[1:], ta.BYTE_VALUES)


def features(column: pa.Array, lexicon: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text; ``lexicon`` holds sorted hashes of marked words."""
    text, bounds = plain_text(column)
    starts, ends = ta.runs(IN_WORD[text], bounds)
    letters = np.concatenate(([0], np.cumsum(IS_LETTER[text])))
    real = letters[ends] > letters[starts]
    # signs at the end of a word are punctuation
    starts, ends = starts[real], ends[real]
    while len(tail := np.flatnonzero(~IS_LETTER[text[ends - 1]] & (text[ends - 1] == ord("!")))):
        ends[tail] -= 1
    first = np.searchsorted(starts, bounds)
    of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    as_is = ta.range_hashes(text, starts, ends, ta.LOWER_VALUES)
    plain = ta.range_hashes(text, starts, ends, PLAIN_VALUES)
    at = np.minimum(np.searchsorted(lexicon, plain), max(len(lexicon) - 1, 0))
    marked = lexicon[at] == plain if len(lexicon) else np.zeros(len(plain), bool)
    weight = np.where(marked, weights[at], 0.0) if len(lexicon) else np.zeros(len(plain))
    person = np.flatnonzero(np.isin(as_is, hashes_of(SECOND_PERSON)))
    begins, stops = np.maximum(person - NEAR, first[of[person]]), np.minimum(person + NEAR + 1, first[of[person] + 1])
    near = ta.covered(begins, stops - begins, len(starts)) & marked
    text, bounds = ta.text_bytes(column)  # as written, for capitals and signs
    rows = len(column)
    by_word = lambda values: np.bincount(of, values, minlength=rows)
    by_byte = lambda marks: np.diff(np.concatenate(([0], np.cumsum(marks)))[bounds])
    words, size = np.maximum(np.diff(first), 1), np.maximum(np.diff(bounds), 1)
    strongest = np.zeros(rows)
    np.maximum.at(strongest, of[marked], weight[marked])
    capitals = (text >= 65) & (text <= 90)
    signs = (text > 32) & (text < 127) & ~IS_LETTER[text] & ~((text >= 48) & (text <= 57))
    return np.stack([
        np.log1p(by_word(marked)), by_word(marked) / words, by_word(weight) / words, strongest, by_word(near) / words,
        by_word(marked & (as_is != plain)) / words, by_byte(capitals) / size, by_byte(text == ord("!")) / size,
        by_byte(signs) / size, np.log1p(np.diff(first)),
    ], 1)


def marked_words(labelled: DataFrame, most: int, least_documents: int) -> list[tuple[str, float]]:
    """The words most typical of toxic documents, with the logarithm of how much more likely they are."""
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    counts = labelled.select("toxic", word).where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    bad, n = labelled.agg(F.sum("toxic"), F.count("*")).first()
    odds = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (n - bad + 1))
    typical = counts.where(F.col("bad") >= least_documents).withColumn("odds", odds).where("odds > 1")
    return [tuple(row) for row in typical.orderBy(F.desc("odds"), "word").limit(most).select("word", "odds").collect()]


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, may_learn: Column, key: str = "doc_id", text: str = "text", label: str = "toxic",
    fit_rows: int = 20_000, most_words: int = 500,
) -> DataFrame:
    """Score every whole text for toxicity.

    ``labels`` gives 0 or 1 for some keys; only documents where ``may_learn`` holds
    are learned from, and at most about ``fit_rows`` of them. The ``most_words`` words most
    typical of toxic documents make up the lexicon. Returns one row per
    document: its key, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on). Scores
    depend on the text alone; null texts count as empty. Without documents of both
    labels every score is the share of toxic ones, or 0. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "toxicity")
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.max(label).cast("int").alias("toxic"))
    rows = docs.where(may_learn).select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    count = known.count()
    chance = F.lit(float(1 << 20) * fit_rows / max(count, 1))
    known = known.where(F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(1 << 20)) < chance)
    labelled = scratch.write("labelled", rows.join(known, "id"))
    parts = labelled.groupBy("toxic").count().collect()
    everything = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    if len(parts) < 2:
        share = float(parts[0]["toxic"]) if parts else 0.0
        scored = everything.select("id", F.lit(share).alias("score"))
        return scored.select(F.col("id").alias(key), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

    words = marked_words(labelled, most_words, least_documents=max(2, min(20, sum(p["count"] for p in parts) // 200)))
    hashes = hashes_of([word for word, _ in words])
    order = np.argsort(hashes)
    lexicon, weights = hashes[order], np.array([odds for _, odds in words])[order]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, "text"):
            values = features(batch.column("text"), lexicon, weights)
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES), values.ravel())
            others = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), lists], [*others, "features"])

    def measured(rows: DataFrame) -> DataFrame:
        kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
        found = rows.mapInArrow(run, f"{kept}, features array<double>")
        return found.withColumn("features", array_to_vector("features"))

    # one part of the labelled documents grows the trees, the other one calibrates them
    train = scratch.write("train", measured(labelled).withColumn("calibrate", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(4)) == 0))
    margin = lambda rows: rows.withColumn("margin", vector_to_array("rawPrediction")[1])
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.2, seed=7).fit(train.where("not calibrate").coalesce(4))
    kept = margin(trees.transform(train.where("calibrate"))).select("margin", F.col("toxic").cast("double").alias("toxic"))
    if kept.limit(1).count() == 0:
        kept = margin(trees.transform(train)).select("margin", F.col("toxic").cast("double").alias("toxic"))
    curve = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="level").fit(kept.coalesce(4))
    scored = curve.transform(margin(trees.transform(measured(everything))))
    # the margin settles the order of documents on one level of the curve
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.98 * F.col("level") + 0.02 / (1 + F.exp(-2 * F.col("margin")))))
    return scored.select(F.col("id").alias(key), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
