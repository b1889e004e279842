"""Groups of equal texts, found by progressive refinement.

Texts can only be equal if their length and a hash of their first characters are. Both are cheap,
so they are counted first; only texts that share them with another one are compared by a hash of
their whole content. Which (length, prefix) classes repeat is kept as a table of fixed size in
which classes can share a bit: that lets a few more texts through and never loses one.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shockpanel.llm.words import FOLD_ASCII

PREFIX_CHARS = 64
CLASS_BITS = 20
_FOLD = FOLD_ASCII.tobytes()


def _text_class(text: Column) -> Column:
    """Number of the bit for the text's length and the hash of its first characters."""
    prefix = F.translate(F.substring(text, 1, PREFIX_CHARS), string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.octet_length(text), prefix).bitwiseAND((1 << CLASS_BITS) - 1)


def _digests(repeated: np.ndarray, all_rows: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = repeated[batch.column(2).to_numpy()]
            texts = batch.column(1).cast(pa.binary())
            digests = [
                hashlib.sha256(text.as_py().translate(_FOLD)).hexdigest() if all_rows or with_others else None
                for text, with_others in zip(texts, shared)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.string()), pa.array(shared)], ["_id", "text_sha256", "_shared"])

    return run


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", all_digests: bool = False) -> DataFrame:
    """One row per document: key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical after lower-casing A-Z; a null text counts as empty. Of
    equal texts the one with the largest key stays. Rows repeated with the same key share its fate,
    and a row without a key stays only if none of its equals has one. ``text_sha256`` is null where
    no other text has the same length and beginning, unless ``all_digests`` asks for it everywhere.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    classes = docs.select(_text_class(content).alias("_class")).groupBy("_class").count().where("count > 1")
    repeated = np.zeros(1 << CLASS_BITS, dtype=bool)
    repeated[classes.select("_class").toPandas()["_class"].to_numpy(np.int64)] = True  # at most 2^CLASS_BITS numbers

    kind = docs.schema[key].dataType.simpleString()
    read = docs.select(F.col(key).alias("_id"), content.alias("_text"), _text_class(content).alias("_class"))
    hashed = read.mapInArrow(_digests(repeated, all_digests), f"_id {kind}, text_sha256 string, _shared boolean")
    groups = hashed.where("_shared").groupBy("text_sha256").agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    alone = hashed.where("NOT _shared").select("_id", F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    shared = hashed.where("_shared").join(groups, "text_sha256").select("_id", "keep_id", "group_size", "text_sha256")
    return alone.unionByName(shared).select(F.col("_id").alias(key), "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
