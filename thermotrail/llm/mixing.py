"""Mix sources to target weights by balanced sampling of whole documents.

A source sampled at a rate of 1.3 includes each document once, plus a second copy with probability 0.3. The cube
method selects the extra copies so that the source's word and document counts both match their expected values.
The flight phase runs on hash-partitioned blocks of bounded size, which spreads a large source over many tasks. The few
undecided documents from each block are merged for another pass, until one small landing phase per source remains.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotrail.llm.cube import LANDING_UNITS, run_flight_phase, run_landing_phase
from thermotrail.llm.staging import finish_pass
from thermotrail.llm.texts import WORD_PATTERN
from thermotrail.operators.ranking import with_global_index

_DECIDED = "chance IN (0, 1)"


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Build a weight column for `plan_mix` that looks up each source by name."""
    lookup = F.create_map(
        *(
            F.lit(x)
            for name, weight in weights.items()
            if name is not None
            for x in (name, weight)
        )
    )
    source = F.col("source")
    weight = F.when(source.isNull(), weights.get(None)).otherwise(
        lookup.cast("map<string, double>")[source]
    )
    return F.coalesce(weight, F.lit(default))


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """Build a weight column for `plan_mix` that repeats ``cycle`` over the sources in code point order, nulls last."""
    return F.lit([float(weight) for weight in cycle])[F.col("place") % len(cycle)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    block_documents: int = 2048,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget, ``total_share`` times the total word count, is allocated to sources by ``weight``. Each source is capped
    at ``max_repeats`` times its own word count, and any excess is redistributed to the others. Returns, for every row
    of ``docs``: ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (the source's target word
    count) and ``copies``. The result depends on the rows and the seed, not on row order or partitioning.

    ``weight`` is an expression over ``source``, ``source_size`` and ``place``, the source's index in code point order.
    No single task holds all sources, so ``source`` can have high cardinality, such as the hosts of a web crawl.

    Null or empty text has size 0, and a source with no words or no weight contributes nothing. Null sources and ids are
    treated as ordinary values. Rows with the same id, source and size get the same number of copies. Long documents
    are never split. Empty input gives an empty result.
    """
    if block_documents < 2 * LANDING_UNITS:
        raise ValueError(f"a block must hold at least {2 * LANDING_UNITS} documents")
    sizes = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        _word_count(docs).alias("size"),
    )
    units = finish_pass(
        sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")),
        "sizes",
    )
    sources = units.groupBy("source").agg(
        F.expr("sum(size * rows) AS source_size"), F.count("*").alias("units")
    )
    weighted = with_global_index(
        sources, [F.col("source").asc_nulls_last()]
    ).withColumn("weight", weight.cast("double"))
    targets = _with_targets(weighted, total_share, max_repeats)

    # Both sides are materialised, so Spark broadcasts the targets if they are small and splits skewed sources if not.
    joined = units.join(
        targets.withColumnRenamed("source", "named"), F.expr("source <=> named")
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    candidates = joined.select(
        *units.columns,
        "source_size",
        "target",
        F.floor(sampling_rate).alias("certain"),
        (sampling_rate - F.floor(sampling_rate)).alias("chance"),
        F.xxhash64("doc_id", "source", "size", F.lit(seed)).alias("draw"),
        F.ceil(F.col("units") / block_documents).alias("blocks"),
    )
    rounded = _round_probabilities(candidates, fan_in=block_documents // LANDING_UNITS)
    exploded = rounded.withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return exploded.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "int(certain + chance) AS copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, with all its columns, by its ``copies`` count from `plan_mix`."""
    selected = (
        plan.filter("copies > 0")
        .select(F.struct("doc_id", "source", "size").alias("unit"), "copies")
        .distinct()
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        _word_count(docs).alias("size"),
    )
    keyed = docs.select(F.struct("*").alias("row"), join_key.alias("unit"))
    return (
        keyed.join(selected, "unit")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def _word_count(docs: DataFrame) -> Column:
    return F.coalesce(F.regexp_count(docs["text"], F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _with_targets(
    sources: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by weight, up to each source's cap. Expects a materialised table, one row per source.

    Uses water-filling, where ``level`` is the number of words per unit of weight. Each iteration caps the saturated
    sources and raises the level to spread the remaining budget over the others. This is Newton's method on a concave
    function, so it converges in a few aggregations.
    """
    cap = F.col("source_size") * float(max_repeats)
    weight = F.greatest("weight", F.lit(0.0))
    level, prev_num_active = 0.0, None
    while True:
        is_active = (weight > 0) & (weight * level < cap)
        is_capped = (weight > 0) & (weight * level >= cap)
        remaining = total_share * F.sum("source_size") - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        num_active, new_level = sources.agg(
            F.count_if(is_active), remaining / F.sum(F.when(is_active, weight))
        ).first()
        if num_active in (0, prev_num_active):
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(level, new_level)
        prev_num_active = num_active


def _round_probabilities(pending: DataFrame, fan_in: int) -> DataFrame:
    """Round every ``chance`` to 0 or 1. Each pass divides the number of blocks per source by ``fan_in``."""
    decided, schema = [], pending.schema.toNullable()
    while True:
        blocks = pending.withColumn("block", F.pmod("draw", "blocks"))
        updated = finish_pass(
            blocks.groupBy("source", "block").applyInArrow(
                _run_block_flight_phase, schema
            ),
            "flight",
        )
        decided.append(updated.filter(_DECIDED))
        pending = updated.filter(f"NOT {_DECIDED}").withColumn(
            "blocks", F.ceil(F.col("blocks") / fan_in)
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, decided)


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    block = block.drop_columns("block").sort_by("draw")
    row_counts = block["rows"].to_numpy().astype(np.float64)
    balancing_vars = np.column_stack(
        [row_counts * block["size"].to_numpy(), row_counts]
    )
    rng = np.random.default_rng(abs(block["draw"][0].as_py()))
    probabilities = run_flight_phase(block["chance"].to_numpy(), balancing_vars, rng)
    if block["blocks"][0].as_py() == 1:
        probabilities = run_landing_phase(probabilities, balancing_vars)
    return block.set_column(
        block.column_names.index("chance"), "chance", pa.array(probabilities)
    )
