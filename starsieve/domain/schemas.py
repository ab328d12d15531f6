"""Explicit schemas for readers that cannot or should not use schema inference."""

from __future__ import annotations

from collections.abc import Iterable

from starsieve.domain.features import FEATURES, feature_columns


def _columns_of_type(data_type: str, names: str | Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names.split() if isinstance(names, str) else names, data_type)


def to_ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


KOI_TYPES = (
    _columns_of_type("bigint", "source_row kepid")
    | _columns_of_type(
        "string", "kepoi_name kepler_name koi_disposition koi_vet_stat koi_vet_date"
    )
    | _columns_of_type("string", "koi_fittype koi_comment koi_quarters")
    | _columns_of_type("double", feature_columns("koi").values())
    | _columns_of_type(
        "double", "koi_time0bk koi_impact koi_insol koi_smet koi_kepmag koi_longp"
    )
)

UPLOAD_TYPES = (
    _columns_of_type("bigint", "request_id upload_id")
    | _columns_of_type("string", "object_name")
    | _columns_of_type("timestamp_ntz", "sent_at")
    | _columns_of_type("double", FEATURES)
)

PREDICTION_LOG_TYPES = (
    _columns_of_type("bigint", "score_id object_id")
    | _columns_of_type("string", "model_name dataset_source eval_set")
    | _columns_of_type("int", "is_confirmed")
    | _columns_of_type("double", "planet_probability")
    | _columns_of_type("timestamp_ntz", "scored_at")
)
