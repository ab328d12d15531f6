"""Predicted classes and confidence levels derived from planet probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsieve.functions.numbers import flag

DECISION_THRESHOLD = 0.5
HIGH_CONFIDENCE = 0.8
MEDIUM_CONFIDENCE = 0.6

# Exclusive lower probability bound for each tier.
CONFIDENCE_TIERS = {
    "Strong Candidate": 0.0,
    "Likely Candidate": 0.3,
    "Uncertain": 0.5,
    "Likely Confirmed": 0.7,
    "Strong Confirmed": 0.85,
}


def prediction(probability: Column) -> Column:
    """Return the predicted class. A probability of exactly 0.5 is classified as non-planet."""
    return flag(probability > DECISION_THRESHOLD)


def confidence_level(score: Column) -> Column:
    return (
        F.when(score > HIGH_CONFIDENCE, "HIGH")
        .when(score > MEDIUM_CONFIDENCE, "MEDIUM")
        .otherwise("LOW")
    )


def tier(probability: Column) -> Column:
    """Return the confidence tier, or null for a probability of exactly 0."""
    return F.coalesce(
        *(
            F.when(probability > cutoff, name)
            for name, cutoff in reversed(CONFIDENCE_TIERS.items())
        )
    )


def build_prediction_columns(probability: Column) -> dict[str, Column]:
    """Build the output columns added to every scored row."""
    return {
        "prediction": prediction(probability),
        "prediction_class": F.when(prediction(probability) == 1, "PLANET").otherwise(
            "NON-PLANET"
        ),
        "confidence_level": confidence_level(probability),
    }
