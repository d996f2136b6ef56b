"""Mix sources to target weights by entropy balancing.

Among all rates at which documents could be repeated, take those closest to 1 in
entropy that give each source its number of words. They are exponentially tilted:
``exp(tilt * size)``, with one tilt for each source, which Newton's method finds on
the dual problem. Rates then become whole numbers of copies so that rounding errors
cancel along the order of size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.llm.storage import Scratch

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
SALTS = 32
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Share ``share`` of all words among sources by weight, none above ``most`` times its own.

    What a capped source leaves is shared again. With sources in the order in which
    they reach their cap, the level of the others follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    rows = sources.withColumn("weight", F.element_at(F.lit(list(weights)), turn.cast("int")).cast("double"))
    rows = rows.withColumn("full", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("full").over(earlier), F.lit(0.0))
    still = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rows = rows.withColumn("level", left / still)  # if all earlier ones are capped and no later one is
    rows = rows.withColumn("open", F.col("level") * F.col("weight") < F.col("full"))
    level = F.min(F.when(F.col("open"), F.struct(F.col("full") / F.col("weight"), "level"))).over(everything)["level"]
    return rows.withColumn("target", F.least("full", F.coalesce(level * F.col("weight"), F.col("full")))).drop(
        "weight", "level", "open"
    )


def find_tilts(sizes: DataFrame, sources: DataFrame, most: int, scratch: Scratch) -> DataFrame:
    """The tilt of each source; ``sizes`` counts its documents of each size.

    Each round is one aggregation over ``sizes``. A Newton step that leaves the
    interval known to hold the root is replaced by its middle.
    """
    state = sources.select(
        "source_key", "target", "full", "mean", F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high")
    )
    for step in range(40):
        size = F.col("size") / F.col("mean")
        rate = tilted(F.col("tilt"), size, most)
        words = F.col("n") * F.col("size") * rate
        sums = sizes.join(state, "source_key").groupBy("source_key", "target", "full", "mean", "tilt", "low", "high").agg(
            F.sum(words).alias("words"), F.sum(F.when(rate < most, words * size).otherwise(0.0)).alias("slope")
        )
        above = F.col("words") > F.col("target")
        low, high = F.when(above, F.col("low")).otherwise(F.col("tilt")), F.when(above, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(F.col("words") - F.col("target"), F.col("slope"))
        inside = newton.isNotNull() & (newton > low) & (newton < high)
        off = F.abs(F.col("words") - F.col("target")) / F.greatest("target", F.lit(1.0))
        done = (off < 1e-7) | (F.col("target") >= F.col("full"))
        tilt = F.when(F.col("target") >= F.col("full"), F.lit(60.0)).when(done, F.col("tilt"))
        tilt = tilt.otherwise(F.when(inside, newton).otherwise((low + high) / 2))
        state = scratch.write(f"tilts-{step}", sums.select(
            "source_key", "target", "full", "mean", tilt.alias("tilt"), low.alias("low"), high.alias("high"), done.alias("done")
        ))
        if not state.where("not done").take(1):
            break
        state = state.drop("done")
    return state.select("source_key", "tilt")


def tilted(tilt: Column, size: Column, most: int) -> Column:
    return F.least(F.exp(F.least(tilt * size, F.lit(60.0))), F.lit(float(most)))


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST,
) -> DataFrame:
    """Say how often a mix takes each document.

    Sources, in code point order with null last, have the weights in turn and
    share ``share`` times all words; none gets over ``most`` times its own. Returns
    one row per document: its key, ``size`` (words), ``source_size``, ``target``
    (words of its source in the mix), ``copies`` (0 to ``most``) and ``taken``
    (``copies * size``). The words taken from a source miss its target by about the
    size of one document. Texts without words are taken once. Reruns agree, and
    rows that are equal in key, source and text may swap their copies.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    rows = scratch.write("rows", docs.select(
        F.col(key).alias("id"), F.col(source).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(key), F.col(text)).alias("dice"),
    )).withColumn("salt", F.pmod("dice", F.lit(SALTS)))
    sizes = scratch.write("sizes", rows.groupBy("source", "source_key", "size").agg(F.count("*").alias("n")))
    sources = sizes.groupBy("source", "source_key").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("n_docs")
    )
    sources = scratch.write("sources", source_targets(sources, weights, share, most).withColumn(
        "mean", F.greatest(F.col("source_size") / F.col("n_docs"), F.lit(1.0))
    ))
    tilts = find_tilts(sizes, sources, most, scratch)

    # where each size begins in the running sum of rates of its source, then each salt within its size
    rates = sizes.drop("source").join(sources.drop("source", "n_docs"), "source_key").join(tilts, "source_key")
    rates = rates.withColumn("rate", F.when(F.col("size") == 0, 1.0).otherwise(tilted(F.col("tilt"), F.col("size") / F.col("mean"), most)))
    smaller = Window.partitionBy("source_key").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rates = rates.withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(smaller), F.lit(0.0)))
    salts = rows.groupBy("source_key", "size", "salt").agg(F.count("*").alias("n_salt"))
    lower = Window.partitionBy("source_key", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    salts = salts.select("source_key", "size", "salt", F.coalesce(F.sum("n_salt").over(lower), F.lit(0)).alias("skip"))
    cells = salts.join(rates.select("source_key", "size", "source_size", "target", "rate", "before"), ["source_key", "size"])

    own = F.row_number().over(Window.partitionBy("source_key", "size", "salt").orderBy("dice", "id")) - 1
    placed = rows.withColumn("own", own).join(cells, ["source_key", "size", "salt"])
    sum_at = lambda place: F.floor(F.col("before") + place * F.col("rate") + 0.5)
    place = F.col("skip") + F.col("own")
    copies = F.least(sum_at(place + 1) - sum_at(place), F.lit(most)).cast("int")
    return placed.withColumn("copies", copies).select(
        F.col("id").alias(key), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def take_copies(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """The mixed documents themselves: each row of ``docs`` as often as the mix takes it.

    Repeated rows are mixed one by one. Null texts and texts without words stay once.
    Columns may have any names; an empty table stays empty.
    """
    scratch = Scratch(docs.sparkSession, "mixed")
    # a row is one column, so that its own columns cannot clash with those added here
    numbered = scratch.write("documents", docs.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")))
    parts = numbered.select("id", F.col("row")[text].alias("text"), F.col("row")[source].alias("source"))
    copies = mix_sources(parts, "id", "text", "source").where("copies > 0").select("id", "copies")
    taken = numbered.join(copies, "id").select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select("row.*")
