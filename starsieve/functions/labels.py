"""Rules that map dispositions to labels. Matching is case-insensitive and does not trim whitespace."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsieve.functions.numbers import flag

# Dispositions and display names for labels 0, 1 and 2, in that order.
THREE_CLASSES = {
    "FALSE POSITIVE": "False Positive",
    "CANDIDATE": "Planet Candidate",
    "CONFIRMED": "Confirmed Exoplanet",
}


def contains_any(disposition: Column, keywords: Iterable[str]) -> Column:
    return F.upper(disposition).rlike("|".join(map(re.escape, keywords)))


def certain_label(disposition: Column) -> Column:
    """Return 1 only for `CONFIRMED`, 0 for a false positive or refuted object, and null otherwise."""
    upper = F.upper(disposition)
    is_refuted = upper.isin("FALSE POSITIVE", "REFUTED") | upper.contains("FP")
    return F.when(upper == "CONFIRMED", 1).when(is_refuted, 0)


def keyword_label(disposition: Column) -> Column:
    """Label by substring match, including the follow-up codes for confirmed (CP) and known (KP) planets."""
    is_planet = contains_any(disposition, ["CONFIRMED", "CP", "KP"])
    return F.when(is_planet, 1).when(
        contains_any(disposition, ["FALSE POSITIVE", "FP", "REFUTED"]), 0
    )


def holdout_label(disposition: Column, preferred_flag: Column | None = None) -> Column:
    """Return a non-null evaluation label from `preferred_flag` if given, else from a `CONFIRMED` disposition."""
    return flag(
        F.upper(disposition) == "CONFIRMED"
        if preferred_flag is None
        else preferred_flag == 1
    )


def three_class_label(disposition: Column) -> Column:
    position = F.array_position(F.lit(list(THREE_CLASSES)), F.upper(disposition))
    return F.when(position > 0, position - 1).cast("int")


def numeric_label(value: Column) -> Column:
    """Truncate a numeric label toward zero. Return null unless the result is 0 or 1."""
    return F.when((value >= 1) & (value < 2), 1).when(F.abs(value) < 1, 0)
