"""Vocabulary lookup: map a token column to its label through ``term_labels``.

A token that is present but unknown gives ``Any``; a NULL token stays NULL,
so "filter absent" and "filter not understood" remain distinct. The
vocabulary is a small fixed table, broadcast after a bounded size check,
so each lookup is a map-side hash join with no shuffle of the event side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.operators.sizing import has_at_most

UNKNOWN_LABEL = "Any"

# Largest vocabulary that is broadcast; a vocabulary is a few hundred terms.
VOCAB_BROADCAST_ROWS = 100_000


def is_small(vocab: DataFrame) -> bool:
    """Whether the vocabulary is proven small enough to broadcast (checked once per job)."""
    return has_at_most(vocab, VOCAB_BROADCAST_ROWS)


def lookup(df: DataFrame, vocab: DataFrame, token: Column | str, out: str,
           normalise: Callable[[Column], Column] | None = None, small: bool = True) -> DataFrame:
    """Add column ``out``: the label of ``token`` in ``vocab``, ``Any`` if unknown, NULL if NULL.

    With ``normalise`` the vocabulary tokens are rewritten the same way as
    the looked-up text before matching; tokens that collide keep the
    smallest label so the join never multiplies rows. ``small`` comes from
    :func:`is_small`; without it the lookup is a shuffle join.
    """
    key = f"_tok_{out}"
    vkey, vlabel = f"_vtok_{out}", f"_vlab_{out}"
    tok = F.col("token")
    entries = vocab.select((normalise(tok) if normalise else tok).alias(vkey), F.col("label").alias(vlabel))
    if normalise:
        entries = entries.groupBy(vkey).agg(F.min(vlabel).alias(vlabel))
    if small:
        entries = F.broadcast(entries)
    token_col = F.col(token) if isinstance(token, str) else token
    joined = df.withColumn(key, token_col).join(entries, F.col(key) == F.col(vkey), "left")
    return (joined.withColumn(out, F.when(F.col(key).isNotNull(), F.coalesce(F.col(vlabel), F.lit(UNKNOWN_LABEL))))
            .drop(key, vkey, vlabel))
