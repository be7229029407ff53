"""Shared pieces of the corpus operators: staged tables, running totals, word hashes."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.session import scratch_path

#: Hash buckets a group is cut into, so that no group meets in one task.
BUCKETS = 256

#: Frees the shuffle files of a query when it ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder of each table that ``staged`` wrote in this run.
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

#: Bytes that separate words: space, tab and the line breaks.
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes of text that are hashed at a time.
_PIECE = 1 << 18


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the input folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps start from the written files, so a lost executor costs only the
    step at hand, and nothing is computed twice. What was shuffled for the table is
    freed at once.
    """
    spark = df.sparkSession
    path, before = scratch_path(spark, name), spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _STAGED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``staged`` returned and no later step reads."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_STAGED.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def hash_bucket(key: Sequence[str], seed: int = 0) -> Column:
    """The bucket of a row, 0 to ``BUCKETS - 1``, from its key columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(BUCKETS)).cast("int")


def running_total(rows: DataFrame, value: Column, groups: Sequence[str], key: Sequence[str],
                  *, order: Sequence[str] = (), name: str = "before",
                  total: str | None = None) -> DataFrame:
    """Add the sum of ``value`` over the rows that stand before each row in its group.

    Rows stand in the order of the ``order`` columns (few distinct values), then
    of a hash of ``key``. Each group is cut into hash buckets that are summed
    first, so a group of any size spreads over many tasks. ``total`` names a
    further column with the whole group's sum. ``rows`` is read twice: stage it
    first if it is costly.
    """
    cell = [*groups, *order, "_bucket"]
    marked = rows.withColumn("_bucket", hash_bucket(key)).withColumn("_value", value.cast("long"))
    sums = marked.groupBy(*cell).agg(F.sum("_value").alias("_sum"))
    whole = Window.partitionBy(*(groups or [F.lit(0)]))
    ahead = whole.orderBy(*order, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(c).alias(f"_{i}") for i, c in enumerate(cell)],
        F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_start"),
        F.sum("_sum").over(whole).alias("_total"),
    )
    inside = Window.partitionBy(*cell).orderBy(F.xxhash64(*key), *key).rowsBetween(
        Window.unboundedPreceding, -1)
    placed = marked.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    same = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(cell)]
    joined = placed.join(starts, same)
    added = [(F.col("_start") + F.col("_inside")).alias(name)]
    if total:
        added.append(F.col("_total").alias(total))
    return joined.select(*rows.columns, *added)


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit mix of each value (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: A random number per byte; capitals A-Z have that of their small letter, and spaces have 0.
_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))
_LETTERS[65:91] = _LETTERS[97:123]
_LETTERS[_IS_SPACE] = 0


def word_hashes(text: np.ndarray, borders: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a text (UTF-8 bytes), and where each word starts.

    Words are what stands between ASCII white space; A-Z count as a-z. No word
    goes past a place in ``borders``.
    """
    inside = ~_IS_SPACE[text]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = np.asarray(borders, np.int64)
    borders = borders[borders < len(text)]
    first[borders] = inside[borders]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    ends = np.append(starts[1:], len(text))
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full((ends - starts).max(), 0x9E3779B97F4A7C15, np.uint64))
        sums = np.zeros(len(starts), np.uint64)
        for low in range(int(starts[0]), len(text), _PIECE):
            high = min(low + _PIECE, len(text))
            some = slice(np.searchsorted(starts, low, side="right") - 1, np.searchsorted(starts, high))
            cuts = np.maximum(starts[some], low)
            place = np.arange(low, high) - np.repeat(starts[some], np.diff(np.append(cuts, high)))
            sums[some] += np.add.reduceat(_LETTERS[text[low:high]] * powers[place], cuts - low)
    return mixed(sums), starts


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` successive words, in order, repeats kept.

    Fewer words than ``width`` make one shingle of the whole sequence; no words, none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, np.uint64(width))
    for i in range(width):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n])
    return out
