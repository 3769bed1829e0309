"""Decoding stored file bytes into text.

Raw bytes of small files that were never split into lines are kept as a
binary column.  Decoding gunzips the files whose listing says ``gzip`` (in a
vectorized pandas UDF, since Spark has no gunzip expression) and then decodes
UTF-8 in the JVM, replacing each maximal ill-formed byte sequence with one
U+FFFD.  Only compressed content travels to Python; the rest stays in the JVM.
"""

from __future__ import annotations

import gzip

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wordmill.functions.decode import lenient_utf8


@F.pandas_udf(BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompress gzip bytes (all members of a multi-member stream)."""
    return content.map(lambda b: None if b is None else gzip.decompress(b))


def decode_blobs(
    blobs: DataFrame,
    files: DataFrame,
    id_col: str = "file_id",
    content_col: str = "content",
    text_col: str = "text",
) -> DataFrame:
    """``(file_id, text)``: each blob decoded, after gunzip when its codec is gzip.

    Blobs without a listing row are read as not compressed.  Empty content
    gives ``''``; well-formed bytes (byte-order marks, CR, LF, NUL) decode
    unchanged.
    """
    codecs = files.select(F.col(id_col), F.col("codec"))
    tagged = blobs.select(id_col, content_col).join(codecs, id_col, "left")
    is_gzip = F.coalesce(F.col("codec") == "gzip", F.lit(False))
    unpacked = tagged.withColumn("unpacked", gunzip(F.when(is_gzip, F.col(content_col))))
    plain = unpacked.select(id_col, F.coalesce("unpacked", content_col).alias(content_col))
    return plain.select(id_col, lenient_utf8(content_col).alias(text_col))
