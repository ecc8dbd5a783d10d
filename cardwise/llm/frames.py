"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.sources.storage import fresh_path

# Whole row of the caller, kept aside so that its columns never clash with ours.
ROW = "_row"


def pack(df: DataFrame, **columns: Column) -> DataFrame:
    """The given working columns beside the caller's whole row in one struct."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(ROW),
                     *[c.alias(name) for name, c in columns.items()])


def unpack(packed: DataFrame, columns: list[str], **outputs: Column) -> DataFrame:
    """The caller's columns again, then the outputs.

    A caller's column that has the name of an output is replaced by the output.
    """
    kept = [F.col(ROW).getField(c).alias(c) for c in columns if c not in outputs]
    return packed.select(*kept, *[c.alias(name) for name, c in outputs.items()])


def number_rows(df: DataFrame) -> DataFrame:
    """The caller's whole rows packed beside ``row``, a number of their own.

    Ids in the data may be missing or repeated; these never are. The numbered rows are
    stored, so every reading sees the same numbers.
    """
    path = fresh_path(df.sparkSession, "numbered")
    pack(df, row=F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def share_of_hash(key: Column, seed: int) -> Column:
    """A repeatable uniform number in [0, 1) for each key."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)


def bounded_sample(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """About n rows (all, if there are fewer), picked by a hash of the key.

    One cheap count sets the share to keep, so the sample is repeatable, is
    taken where the rows lie, and its size does not grow with the table.
    """
    total = df.count()
    return df if total <= n else df.filter(share_of_hash(F.col(key), seed) < n / total)


def words(text: Column) -> Column:
    """Lower-case words of a text: its runs of letters, marks and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a stored table for a broadcast join after counting it; larger ones join by shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], hot: int = 100_000) -> DataFrame:
    """Inner join to a table with one row per key and n, how many rows have that key.

    The rows of a key with more than ``hot`` of them stay where they lie and meet a
    broadcast copy of their key's row; there are at most as many such keys as ``hot``
    goes into the rows. All other keys join by shuffle. ``rows`` is read twice.
    """
    large = F.broadcast(counted.filter(F.col("n") > hot))
    others = rows.join(large.select(*keys), keys, "left_anti")
    return rows.join(large, keys).unionByName(others.join(counted.filter(F.col("n") <= hot), keys))
