"""Mixing sources to target weights by Poisson replication.

A source whose share should grow is repeated, one whose share should shrink is thinned: each
document gets a number of copies drawn from a Poisson distribution whose mean is its source's
target repetition rate.  The draw inverts the distribution at a number hashed from the seed and
the document's identifier, so it is the same on every run and on every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.staging import staged

#: Means above this are drawn as a sum of equal parts; a part's distribution needs this many terms.
PART_MEAN, PART_TERMS = 32, 160

CUMULATIVE = f"""aggregate(sequence(1, {PART_TERMS}),
    named_struct('term', exp(-part_mean), 'total', exp(-part_mean), 'steps', array(exp(-part_mean))),
    (a, k) -> named_struct('term', a.term * part_mean / k, 'total', a.total + a.term * part_mean / k,
                           'steps', array_append(a.steps, a.total + a.term * part_mean / k)),
    a -> a.steps)"""

#: The hash's upper 53 bits as a number between 0 and 1; copies of a part: the steps that it has passed.
COPIES = """aggregate(sequence(1, parts), 0, (n, part) -> n + size(filter(steps,
    s -> s <= (shiftrightunsigned(xxhash64({seed}, part, {id}), 11) + 0.5D) / 9007199254740992D)))"""


def repetition_rates(documents: DataFrame, source_column: str, weights: dict[str, float] | None, power: float) -> DataFrame:
    """source, rows, rate: the mean number of copies with which each source reaches its share.

    ``weights`` names each source's target weight (a source without one gets none); without it
    a source's weight is its number of rows to the ``power``.  The expected number of
    rows stays that of the input.
    """
    sizes = documents.groupBy(F.col(source_column).alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        target = F.pow("rows", F.lit(power))
    else:
        target = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]), F.coalesce("source", F.lit(""))), F.lit(0.0))
    sizes = staged(sizes.withColumn("weight", target), "source_sizes")
    total = sizes.agg(F.sum("rows").alias("all_rows"), F.sum("weight").alias("all_weight")).first()
    if not total.all_weight:
        return sizes.select("source", "rows", F.lit(0.0).alias("rate"))
    return sizes.select("source", "rows", (F.col("weight") / total.all_weight * total.all_rows / F.col("rows")).alias("rate"))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5, seed: int = 42,
                source_column: str = "source", id_column: str = "doc_id", copy_column: str | None = None) -> DataFrame:
    """Repeat or thin documents so that sources reach their weights, in a random order.

    Returns the columns of ``documents`` and, if named, ``copy_column`` (1, 2, ... for each document).
    A column of ``documents`` with that name gives way to it.  Null sources are a source of their own (its target weight is that of "").  Repeated rows are
    drawn alike, since their identifiers are equal.  Null texts are kept as they are; an empty
    table gives no rows.
    """
    rates = repetition_rates(documents, source_column, weights, power)
    rates = (rates.withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_MEAN).cast("int")))
             .withColumn("part_mean", F.col("rate") / F.col("parts")).withColumn("steps", F.expr(CUMULATIVE)))
    rates = staged(rates.select("source", "parts", "steps"), "repetition_rates")
    rows = documents.select(F.col(source_column).alias("key"), F.col(id_column).alias("id"), F.struct(*[F.col(f"`{c}`") for c in documents.columns if c.lower() != (copy_column or "").lower()]).alias("row"))
    drawn = rows.join(rates, F.col("key").eqNullSafe(F.col("source"))).withColumn("copies", F.expr(COPIES.format(seed=int(seed), id="id")))
    copies = drawn.where("copies > 0").select("id", "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    mixed = copies.withColumn("place", F.xxhash64(F.lit(int(seed)), "copy", "id", F.lit("place"))).repartition("place").sortWithinPartitions("place")
    return mixed.select("row.*", *([F.col("copy").alias(copy_column)] if copy_column else []))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that a source weighs the square root of its size."""
    return mix_sources(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"), copy_column="copy")
