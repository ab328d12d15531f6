"""Prioritize unresolved candidates for follow-up observation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.domain.catalogs import CATALOGS, ROW_ID_COL, CatalogConfig
from starsieve.domain.features import PROBABILITY_COL, SOURCE_COL
from starsieve.functions.confidence import tier
from starsieve.functions.labels import keyword_label
from starsieve.functions.numbers import column
from starsieve.jobs import job
from starsieve.models.released import load_models
from starsieve.models.saved import BEST_MODEL
from starsieve.operators.cleaning import clean_catalog
from starsieve.operators.cumulative import with_group_rank
from starsieve.operators.unifying import get_disposition, mapped_features, union_all
from starsieve.plans.catalogs.sanitizing import read_raw_catalog
from starsieve.session import map_concurrently, materialize, run_concurrently
from starsieve.sources.folders import resolve_output_folder

# The object name column in each catalogue.
OBJECT_NAME_COLUMNS = {"koi": "kepoi_name", "toi": "toi", "k2": "pl_name"}
# Round probabilities before ranking so floating-point error does not break ties.
RANKING_DECIMALS = 12


@job
def rank_open_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    model: str = BEST_MODEL,
) -> DataFrame:
    """Rank all candidates that are neither confirmed nor refuted by predicted planet probability.

    The three catalogues are cleaned with the same rules as the sanitizing jobs, then scored with a
    saved model. `priority` is a 1-based rank across all sources, with ties broken by source and
    row ID. The full ranking is published as `follow_up`.
    """
    output_folder = resolve_output_folder(spark, out_dir)

    def read_open_candidates(catalog: CatalogConfig) -> DataFrame:
        cleaned = clean_catalog(
            read_raw_catalog(data_dir, output_folder, catalog), catalog
        )
        valid_df, source = cleaned.kept, catalog.source
        name_col = cleaned.mapping.get(
            OBJECT_NAME_COLUMNS[source], OBJECT_NAME_COLUMNS[source]
        )
        return valid_df.where(
            keyword_label(get_disposition(valid_df, source)).isNull()
        ).select(
            F.lit(source).alias(SOURCE_COL),
            ROW_ID_COL,
            (column(name_col) if name_col in valid_df.columns else F.lit(None))
            .cast("string")
            .alias("object_name"),
            *mapped_features(valid_df, source),
        )

    models, candidate_dfs = run_concurrently(
        spark,
        lambda: load_models(spark, model_dir or data_dir),
        lambda: map_concurrently(spark, read_open_candidates, CATALOGS.values()),
    )
    id_cols = [SOURCE_COL, ROW_ID_COL, "object_name"]
    scored = materialize(
        models.score(models.vectorize(union_all(candidate_dfs), id_cols), model).select(
            *id_cols, PROBABILITY_COL
        )
    )
    ranked = with_group_rank(
        scored,
        [],
        [F.round(PROBABILITY_COL, RANKING_DECIMALS).desc(), SOURCE_COL, ROW_ID_COL],
    )
    follow_up_df = ranked.select(
        *scored.columns,
        tier(F.col(PROBABILITY_COL)).alias("tier"),
        F.col("place").alias("priority"),
    )
    with output_folder.publishing("follow_up") as version:
        return version.write_table("candidates", follow_up_df)
