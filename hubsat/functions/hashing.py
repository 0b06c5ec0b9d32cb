"""Digests for hash keys and change detection.

Every digest in the vault is built the same way, so equal inputs give equal
digests in every dataset:

1. each value is cast to its declared type, then to text (decimals keep their
   scale, dates print as ``yyyy-MM-dd``); floating-point columns are refused
   because their text form differs between engines;
2. in text values a backslash is put before each ``\\``, ``|`` and ``^``;
3. NULL is written ``^^``;
4. the values are joined with ``||`` in declared order and hashed with MD5,
   giving 32 lower-case hex characters.

A hash key is NULL when all of its inputs are NULL (it can never join); a
hashdiff is never NULL. All of this is plain Spark SQL expressions, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

NULL_MARKER = "^^"
SEPARATOR = "||"
# Characters escaped with a backslash inside text values, so that text cannot
# imitate a separator or the NULL marker.
ESCAPE_PATTERN = r"([\\|^])"
ESCAPE_REPLACEMENT = r"\\$1"


def _column_type(df: DataFrame | None, name: str) -> DataType | None:
    if df is None:
        return None
    return df.schema[name].dataType


def encode_value(col: Column, dtype: DataType | None = None) -> Column:
    """Text form of one value for hashing: escaped text, or the NULL marker."""
    if isinstance(dtype, (DoubleType, FloatType)):
        raise TypeError("floating-point columns cannot be hashed; cast them to a decimal first")
    text = col.cast("string")
    if dtype is None or isinstance(dtype, StringType):
        text = F.regexp_replace(text, ESCAPE_PATTERN, ESCAPE_REPLACEMENT)
    return F.coalesce(text, F.lit(NULL_MARKER))


def _digest(df: DataFrame | None, cols: Sequence[str]) -> Column:
    parts = [encode_value(F.col(c), _column_type(df, c)) for c in cols]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def hashdiff(df: DataFrame | None, cols: Sequence[str]) -> Column:
    """Change digest of a payload; never NULL, NULL equals NULL."""
    return _digest(df, cols)


def hash_key(df: DataFrame | None, cols: Sequence[str]) -> Column:
    """Digest of a single or composite key; NULL when every part is NULL."""
    any_present = F.lit(False)
    for c in cols:
        any_present = any_present | F.col(c).isNotNull()
    return F.when(any_present, _digest(df, cols))


def link_hash_key(df: DataFrame | None, parent_hks: Sequence[str]) -> Column:
    """Digest of a relationship: its parents' hash keys, in order."""
    return hash_key(df, parent_hks)


def link_hash_key_of(df: DataFrame, parents: Sequence[Sequence[str]]) -> Column:
    """The same digest straight from the parents' natural key columns."""
    hks = [hash_key(df, cols) for cols in parents]
    any_present = F.lit(False)
    for hk in hks:
        any_present = any_present | hk.isNotNull()
    return F.when(any_present, F.md5(F.concat_ws(SEPARATOR, *[encode_value(hk) for hk in hks])))


def constant_digest(text: str) -> Column:
    """MD5 of a fixed label, folded to a literal by the optimizer."""
    return F.md5(F.lit(text))
