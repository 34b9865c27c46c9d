"""Mixing sources to target weights by nested hash thresholds.

Each document has a fixed point on a hash line. A source contributes some full copies of all
its documents, and those documents once more whose point lies below the source's cut. A larger
budget moves the cut up, so smaller mixes are contained in larger ones. The cut is found from
histograms: sizes are summed by source and coarse bucket of the line, only the bucket that the
budget ends in is split further, and the documents are then chosen with a plain filter. One
document beyond the cut, the one that fits best, fills the rest of a source's budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapyard.sources.storage import materialize

#: A source's weight, by its place in code-point order; the list repeats.
WEIGHTS = (1, 2, 3)
#: No document is used more often than this.
MAX_COPIES = 3

_POINT_BITS = 60
#: Bits of the hash line that each round of histograms leaves undivided.
_ROUNDS = (48, 36, 0)
_DRAWN = ("source_size", "target", "copies")


def word_count(text: Column) -> Column:
    """Number of words between white space (space, tab to carriage return); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def hash_point(doc_id: Column) -> Column:
    """Place of a document on the hash line: the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _POINT_BITS)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES
) -> DataFrame:
    """Target size of each source, from ``source`` and ``source_size`` (one row per source).

    Together the targets equal all sizes. A source gets its share by weight but at most
    ``max_copies`` times its size; what it cannot take is shared among the others by weight.
    Sources are taken in the order in which they reach that limit, so those before a source
    that stays below it are exactly the limited ones. Windows without partitions see one row
    per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighted = sizes.withColumn(
        "weight",
        F.element_at(
            F.array(*[F.lit(float(w)) for w in weights]),
            ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"),
        ),
    ).withColumn("most", F.col("source_size").cast("double") * max_copies)
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    limited = weighted.withColumn("full", F.col("most") * open_weight <= left * F.col("weight"))
    rest = F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(
        F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0)
    )
    rest_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return limited.select(
        "source", "source_size",
        F.when(F.col("full"), F.col("most")).otherwise(rest * F.col("weight") / rest_weight).alias("target"),
    )


def plan_mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How much each source gives to the mix.

    Takes ``doc_id``, ``source`` and ``size``. Returns one row per source (null is a source
    too): ``source``, ``source_size``, ``target``, ``full_copies`` of every document, ``cut``,
    below which a document's point earns it one copy more, and ``top_up``, the point of the one
    document beyond the cut whose size best fills what is then missing.
    """
    points = sized.select("source", "size", hash_point(F.col("doc_id")).alias("point"))
    targets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies
    )
    full = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    plan = materialize(
        targets.withColumn("full_copies", full).withColumn(
            "rest", F.col("target") - F.col("full_copies") * F.col("source_size")
        ),
        "mix-targets",
    )
    open_cells = plan.select(
        F.col("source").alias("of"), "rest", F.lit(0).cast("long").alias("cell"), F.lit(0).cast("long").alias("below")
    )
    width = _POINT_BITS
    for bits in _ROUNDS:
        inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("point", width) == F.col("cell"))
        histogram = (
            points.join(open_cells, inside)
            .groupBy("source", F.shiftright("point", bits).alias("next"))
            .agg(F.sum("size").alias("n"), F.first("rest").alias("rest"), F.first("below").alias("start"))
        )
        upto = F.col("start") + F.sum("n").over(Window.partitionBy("source").orderBy("next"))
        boundary = histogram.withColumn("upto", upto).where(
            (F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("n") <= F.col("rest"))
        )
        open_cells = materialize(
            boundary.select(
                F.col("source").alias("of"), "rest", F.col("next").alias("cell"),
                (F.col("upto") - F.col("n")).alias("below"), "upto",
            ),
            "mix-boundary",
        )
        width = bits
    missing = F.col("rest") - F.col("below")
    gap = F.abs(F.col("size") - missing)
    top_up = (
        points.join(open_cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("point") >= F.col("cell")))
        .where(gap < missing).groupBy("source").agg(F.min(F.struct(gap.alias("gap"), "point")).alias("best"))
        .select(F.col("source").alias("for"), F.col("best.point").alias("top_up"))
    )
    return (
        plan.join(open_cells.select("of", "cell"), F.col("source").eqNullSafe(F.col("of")), "left")
        .join(top_up, F.col("source").eqNullSafe(F.col("for")), "left")
        .select("source", "source_size", "target", "full_copies", F.coalesce("cell", F.lit(0)).alias("cut"), "top_up")
    )


def draw_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Every row of ``docs`` with ``source_size``, ``target`` and ``copies``, its uses in the mix.

    ``docs`` has ``doc_id`` and ``source``; columns already named like the new ones are
    replaced. Rows that share a ``doc_id`` and source are used equally often.
    """
    quotas = plan.select(
        F.col("source").alias("_of"), "source_size", "target",
        F.col("full_copies").alias("_full"), F.col("cut").alias("_cut"), F.col("top_up").alias("_top_up"),
    )
    point = hash_point(F.col("doc_id"))
    extra = ((point < F.col("_cut")) | point.eqNullSafe(F.col("_top_up"))).cast("long")
    rows = docs.drop(*_DRAWN)
    return rows.join(quotas, F.col("source").eqNullSafe(F.col("_of"))).select(
        *rows.columns, "source_size", "target", (F.col("_full") + extra).alias("copies")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Mix the documents of all sources to their target weights.

    Takes ``doc_id``, ``source`` and ``text``. Returns one row per input row: ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` (its source's), ``taken`` (words the mix
    takes from it, repeats counted) and ``copies``. Null and empty texts have size 0, and a
    source of only such texts has target 0. An empty table gives an empty mix.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return draw_mix(sized, plan_mix(sized, weights, max_copies)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
