"""Row numbering: top N per group, global row indexes, and surrogate keys for new rows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotrail.functions.values import ColumnOrName
from thermotrail.sources.scratch import materialize

_ID_BUCKETS = 4096
# monotonically_increasing_id stores the row number in this many low bits, and the partition id above them.
_ROW_BITS = 33


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int = 1,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    For a limit up to 1000, Spark trims each group in every input split before the shuffle, so a large group
    costs no more than a small one.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= limit)


def with_global_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], index_column: str = "place"
) -> DataFrame:
    """Materialize the rows with a contiguous zero-based index. ``order_by`` must have no ties.

    Each task numbers one range partition, and only the partition sizes are collected to compute the offsets.
    """
    ranges = materialize(
        df.orderBy(*order_by).withColumn(index_column, F.monotonically_increasing_id()),
        "places",
    )
    partition_id = F.shiftright(index_column, _ROW_BITS).cast("int")
    row_index = F.col(index_column) % 2**_ROW_BITS
    sizes = dict(ranges.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return ranges.withColumn(
        index_column,
        F.expr(f"array({', '.join(map(str, offsets))})")[partition_id] + row_index,
    )


def fill_ids(
    df: DataFrame, id_column: str, keys: Sequence[str], max_id: int
) -> DataFrame:
    """Replace null ids with unique ids greater than ``max_id``. The keys must be unique.

    Rows are hashed into buckets that assign interleaved ids. This needs no global sort, and a retried task
    assigns the same ids. As with a database sequence, the ids may have gaps.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_ID_BUCKETS))
    row_index = (
        F.row_number().over(
            Window.partitionBy(bucket).orderBy(F.isnotnull(id_column), *keys)
        )
        - 1
    )
    return df.withColumn(
        id_column,
        F.coalesce(
            id_column, row_index.cast("long") * _ID_BUCKETS + bucket + max_id + 1
        ),
    )
