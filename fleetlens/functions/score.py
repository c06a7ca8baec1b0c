"""The 0-100 safety score as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.config import DEFAULT_CONFIG, SafetyConfig
from fleetlens.functions.numeric import clip, round_half_even


def nonzero_records(total: Column) -> Column:
    """The rate denominator: the record count, or 1 when it is 0."""
    return F.when(total == 0, F.lit(1).cast("bigint")).otherwise(total)


def penalty(records: Column, cfg: SafetyConfig = DEFAULT_CONFIG, count_suffix: str = "_Count") -> Column:
    """Weighted sum of per-record event rates, summed in the configured order."""
    terms = [F.lit(w) * (F.col(f"{e}{count_suffix}") / records) for e, w in cfg.penalty_weights]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def raw_score(records: Column, cfg: SafetyConfig = DEFAULT_CONFIG, count_suffix: str = "_Count") -> Column:
    """Unclipped, unrounded score: base minus scaled penalty."""
    return F.lit(cfg.score_base) - penalty(records, cfg, count_suffix) * F.lit(cfg.score_scale)


def safety_score(records: Column, cfg: SafetyConfig = DEFAULT_CONFIG, count_suffix: str = "_Count") -> Column:
    """Score clipped to [0, 100] and rounded half to even at 2 decimals."""
    return round_half_even(clip(raw_score(records, cfg, count_suffix), 0.0, cfg.score_base), 2)
