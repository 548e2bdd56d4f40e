"""Words and small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import run_dir

# A word is a run of characters other than the ASCII blanks (space, tab, line feed,
# vertical tab, form feed, carriage return). bytes.split() cuts UTF-8 text the same way.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Lower-cases A-Z only, so that results do not depend on a locale or a Unicode version.
LOWER_ASCII = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

# ASCII punctuation to blanks.
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str) -> list[bytes]:
    """The words of a text in lower case, cut at blanks and ASCII punctuation."""
    return text.lower().encode().translate(PLAIN).split()


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8(text: Column) -> Column:
    """The text as UTF-8 bytes, which Python tasks split without decoding; null becomes empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def with_ids(docs: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Documents whose key is (left_semi) or is not (left_anti) among ``ids``; rows without a key stay."""
    chosen = docs.where(F.col(key).isNotNull()).join(ids.select(key), key, how).select(docs.columns)
    return chosen.unionByName(docs.where(F.col(key).isNull()))


def packed_text(text: Column) -> Column:
    """Texts (bytes) compressed: half the size on their way through a shuffle."""

    def pack(texts: pd.Series) -> pd.Series:
        packer = zstandard.ZstdCompressor(level=1)
        return texts.map(packer.compress)

    return F.pandas_udf(pack, "binary")(text)


def unpack(text: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(text)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send Python tasks fewer rows at once: ten thousand texts, the usual batch, fill much of a small executor.

    Holds for jobs that run inside the block; the session's own setting is restored.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to a new Parquet table in the shared folder: smaller than a checkpoint, and read by column."""
    path = f"{run_dir(rows.sparkSession, name)}/rows.parquet"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


HOT_KEYS = 500


def join_split(rows: DataFrame, lookup: DataFrame, keys: list[str], met: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, whose column ``met`` says how many of the ``total`` rows a key meets.

    A key that meets over 1/500 of all rows would fill one task. There are fewer than 500
    such keys, so their lookup rows are broadcast and no row has to move; the others are
    shuffled. ``lookup`` has one row a key; both tables are read twice, so store them first.
    """
    hot = F.col(met) * HOT_KEYS > total
    many = F.broadcast(lookup.where(hot))
    few = rows.join(many.select(*keys), keys, "left_anti").join(lookup.where(~hot), keys)
    return rows.join(many, keys).unionByName(few)
