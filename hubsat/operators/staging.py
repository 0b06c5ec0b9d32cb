"""Staging: keep the declared columns, stamp load metadata, add digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubsat.functions.hashing import hash_key, hashdiff, link_hash_key

LOAD_TS = "load_ts"
RSRC = "rsrc"


def stamp_metadata(df: DataFrame, cols: Sequence[str], load_ts: Column, rsrc: str) -> DataFrame:
    """Keep ``cols`` in order and add the load time and record source."""
    return df.select(*cols, load_ts.alias(LOAD_TS), F.lit(rsrc).alias(RSRC))


def add_hashes(
    df: DataFrame,
    hash_keys: Sequence[tuple[str, Sequence[str]]] = (),
    link_keys: Sequence[tuple[str, Sequence[str]]] = (),
    diff: tuple[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Append hash keys, then link keys over those hash keys, then the hashdiff.

    Link keys digest the parents' hash keys, so they are added in a second
    projection that can refer to the first one's columns.
    """
    out = df.select("*", *[hash_key(df, cols).alias(name) for name, cols in hash_keys])
    if link_keys:
        out = out.select("*", *[link_hash_key(out, cols).alias(name) for name, cols in link_keys])
    if diff is not None:
        name, cols = diff
        out = out.select("*", hashdiff(out, cols).alias(name))
    return out


def valid_keys(df: DataFrame, key: str, placeholder: int | None = -1) -> DataFrame:
    """Rows whose key is present and is not the source's "unknown" placeholder."""
    cond = F.col(key).isNotNull()
    if placeholder is not None:
        cond = cond & (F.col(key) != F.lit(placeholder))
    return df.where(cond)


def non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows where none of ``keys`` is NULL; placeholders stay."""
    return df.dropna(subset=list(keys))


def any_key_present(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNotNull()
    return cond


def all_keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
