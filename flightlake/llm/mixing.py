"""Mixing the documents of several sources to target weights by Pareto order sampling.

Each source has a target in words, which is so many times its size. That is how often its documents
are taken on average; longer ones are expected more often than shorter ones, as they hold more
connected text. The whole part of what is expected of a document is allocated for certain. The
rest is its inclusion probability p, and the source's documents are ranked by random odds over
inclusion odds, (u / (1 - u)) / (p / (1 - p)), the first ones being taken until the target is met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.store import written

# A document is taken at most so many times.
MAX_COPIES = 3
# A document of so many words is halfway between the least and the most favoured ones.
MIDDLE_SIZE = 400
# The ranking of a source is summed up in so many steps before one step is looked at by row.
RANK_STEPS = 8192


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """(source, source_size, target): what each source should give, from (source, size) rows.

    Sources in code point order, null last, weigh ``weights``, repeating, and share the sum
    of all sizes. A target stops at ``max_copies`` times its source's size, and the excess is
    shared out again by weight until no target is above. That ends at one level L with
    target = min(weight * L, cap), found here by sorting the sources by cap / weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source stands in these windows, whatever the number of documents.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(order) - 1) % len(weights) + 1)
    weighed = (totals.withColumn("__w", weight)
               .withColumn("__cap", F.lit(float(max_copies)) * F.col("source_size")))
    by_level = Window.orderBy(F.col("__cap") / F.col("__w"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    upto = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if the sources before this one were all capped.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("__cap").over(upto), F.lit(0.0)))
             / F.sum("__w").over(rest))
    levels = weighed.withColumn("__level", level)
    # The first source that its level doesn't fill sets the level of all after it.
    settled = F.min(F.when(F.col("__level") * F.col("__w") <= F.col("__cap"),
                           F.struct(F.col("__cap") / F.col("__w"), F.col("__level").alias("l")))
                    ).over(everything)["l"]
    return levels.select("source", "source_size",
                         F.least(F.col("__cap"), F.coalesce(settled * F.col("__w"), F.col("__cap"))
                                 ).alias("target"))


def expected_copies(share: Column, size: Column, mean_favour: Column, max_copies: int = MAX_COPIES) -> Column:
    """How often a document is taken on average, from 0 to ``max_copies``.

    ``share`` is the source's target over its size, and ``mean_favour`` the mean of ``favour``
    over the source's words, so the words expected of all its documents add up to the target.
    """
    return share + F.least(share, max_copies - share) * (favour(size) - mean_favour)


def favour(size: Column) -> Column:
    """From 0 for empty documents towards 1 for long ones."""
    return size / (size + MIDDLE_SIZE)


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 7,
        key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``key``, ``keep``, source, size, source_size, target, copies and taken.

    ``copies`` (0 to ``MAX_COPIES``) says how often the mix takes the document, and ``taken``
    is copies * size. The words taken from a source differ from its target by at most half of
    the one document at the cut. Documents without words are taken as often as the whole part
    says, and add nothing. Draws depend on the key, the size and ``seed`` only, so reruns agree.
    Repeated keys are sampled together; a row number in ``keep`` tells their rows apart.
    ``docs`` needs ``key``, ``keep``, ``source`` and ``text``.
    """
    sized = written(docs.select(key, *keep, "source", word_count(F.col(text)).alias("size")), "mix-sizes")
    targets = source_targets(sized, weights)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    means = sized.groupBy(F.col("source").alias("__favoured")).agg(
        F.coalesce(F.try_divide(F.sum(favour(F.col("size")) * F.col("size")), F.sum("size")), F.lit(0.0)).alias("__favour"))
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col("size")), 11)
    u = (bits.cast("double") + 0.5) / float(1 << 53)
    p = F.col("__p")
    expected = (sized.withColumnRenamed("source", "__source")
                .join(targets, F.col("__source").eqNullSafe(F.col("source"))).drop("__source")
                .join(means, F.col("source").eqNullSafe(F.col("__favoured"))).drop("__favoured")
                .withColumn("__copies", expected_copies(share, F.col("size"), F.col("__favour")))
                .withColumn("__whole", F.least(F.floor(F.col("__copies") + 1e-9), F.lit(MAX_COPIES))))
    # What the certain copies leave of each source's target.
    left = expected.groupBy(F.col("source").alias("__left")).agg(
        (F.first("target") - F.sum(F.col("__whole") * F.col("size"))).alias("__wanted"))
    ranked = (expected.join(left, F.col("source").eqNullSafe(F.col("__left"))).drop("__left")
              .withColumn("__p", F.greatest(F.col("__copies") - F.col("__whole"), F.lit(0.0)))
              .withColumn("__rank", F.when(p > 1e-9, u / (1 - u) * (1 - p) / p))
              # rank / (1 + rank) keeps the order and lies between 0 and 1.
              .withColumn("__step", F.floor(F.col("__rank") / (1 + F.col("__rank")) * RANK_STEPS)))
    wanted = F.col("__wanted")

    before = (Window.partitionBy("source").orderBy("__step")
              .rowsBetween(Window.unboundedPreceding, -1))
    steps = (ranked.where(F.col("__step").isNotNull()).groupBy("source", "__step")
             .agg(F.sum("size").alias("__n"), F.first(wanted).alias("__wanted"))
             .withColumn("__start", F.coalesce(F.sum("__n").over(before), F.lit(0)))
             # The step in which the source reaches its target.
             .where((F.col("__start") < F.col("__wanted"))
                    & (F.col("__start") + F.col("__n") >= F.col("__wanted")))
             .select(F.col("source").alias("__source"), F.col("__step").alias("__cut"), "__start"))
    cut = ranked.join(steps, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")
    at_cut = F.col("__step") == F.col("__cut")
    so_far = (Window.partitionBy("source", "__step").orderBy("__rank", key, *keep)
              .rowsBetween(Window.unboundedPreceding, -1))
    # Only rows of the cut step are summed in order; the others need no window.
    middle = (cut.where(at_cut)
              .withColumn("__upto", F.col("__start") + F.coalesce(F.sum("size").over(so_far), F.lit(0)))
              .withColumn("__extra", (F.col("__upto") + F.col("size") / 2 <= wanted).cast("int")))
    others = cut.where(~F.coalesce(at_cut, F.lit(False))).withColumn(
        "__extra", F.coalesce(F.col("__step") < F.col("__cut"), F.lit(False)).cast("int"))
    out = [key, *keep, "source", "size", "source_size", "target",
           (F.col("__whole") + F.col("__extra")).cast("int").alias("copies")]
    return (middle.select(*out).unionByName(others.select(*out))
            .withColumn("taken", F.col("copies") * F.col("size")))


def repeated(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mixed`` takes it, in its own columns.

    Keys must be unique in both; null keys match each other.
    """
    copies = mixed.where("copies > 0").select(F.col(key).alias("__key"), "copies")
    return (docs.join(copies.withColumnRenamed("copies", "__copies"),
                      F.col(key).eqNullSafe(F.col("__key")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*[docs[c] for c in docs.columns]))
