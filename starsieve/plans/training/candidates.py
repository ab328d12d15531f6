"""Train directly on the catalogs, including their unconfirmed candidates."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.domain.catalogs import CATALOGS, KOI, ROW_ID_COL, CatalogConfig
from starsieve.domain.features import (
    FEATURES,
    LABEL_COL,
    PROBABILITY_COL,
    SEED,
    SOURCE_COL,
)
from starsieve.functions.confidence import HIGH_CONFIDENCE, prediction
from starsieve.functions.labels import THREE_CLASSES, keyword_label, three_class_label
from starsieve.functions.numbers import assemble_imputed_vector, is_floating
from starsieve.jobs import job
from starsieve.models.experiment import (
    Experiment,
    unpivot_predictions,
    compute_split_metrics,
)
from starsieve.models.presets import base_learners
from starsieve.operators.cleaning import clean_catalog
from starsieve.operators.splits import holdout_split
from starsieve.operators.unifying import (
    get_disposition,
    mapped_features,
    select_signal_columns,
    union_all,
)
from starsieve.session import map_concurrently, materialize
from starsieve.sources.files import write_csv
from starsieve.sources.folders import Folder, resolve_output_folder
from starsieve.sources.tables import SIGNAL_ID, read_catalog, read_repartitioned


def _classify(catalog_df: DataFrame, full_size: bool, seed: int) -> DataFrame:
    labelled_df = catalog_df.withColumn(
        LABEL_COL, three_class_label(get_disposition(catalog_df, KOI.source))
    )
    split_df = holdout_split(labelled_df, ROW_ID_COL, F.col(LABEL_COL), seed=seed)
    split_df = split_df.withColumn(
        "split",
        F.when(F.col(LABEL_COL).isNull(), "unlabelled").otherwise(F.col("split")),
    )
    feature_cols = [field.name for field in catalog_df.schema if is_floating(field)]
    experiment = Experiment.on_split(
        split_df, ROW_ID_COL, feature_cols, len(THREE_CLASSES)
    )
    forest = base_learners(full_size)["random_forest"].fit(experiment.train)

    vectors_df = split_df.withColumn(
        "vector", assemble_imputed_vector(split_df, experiment.medians)
    )
    confidence = F.array_max("probabilities")
    class_name = F.element_at(
        F.lit(list(THREE_CLASSES.values())),
        F.array_position("probabilities", confidence).cast("int"),
    )
    scored_df = forest.class_probabilities(vectors_df, "probabilities")
    return scored_df.withColumns(
        {"classification": class_name, "confidence": confidence}
    ).drop("vector", "probabilities")


def _record_status(output_folder: Folder, status: str, **details: object) -> None:
    with output_folder.publishing("classification_status") as version:
        version.write_json("status.json", {"status": status, **details})


@job
def classify_three_way(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    full_size: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Train on 70% of the KOI catalog, then classify every row as false positive, candidate or confirmed.

    The classified catalog is exported as CSV in `classified_koi`, and the job status is
    recorded in `classification_status`.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    try:
        classified_df = materialize(
            _classify(
                read_repartitioned(spark, data_dir, KOI.table, reused=True),
                full_size,
                seed,
            )
        )
        with output_folder.publishing("classified_koi") as version:
            write_csv(classified_df.drop(LABEL_COL, "split"), (version / "csv").path)
    except Exception as error:
        _record_status(output_folder, "failed", rows_processed=0, error=str(error))
        raise
    _record_status(output_folder, "completed", rows_processed=classified_df.count())
    return classified_df.select(
        ROW_ID_COL,
        F.col(LABEL_COL).alias("label"),
        "split",
        "classification",
        "confidence",
    )


@job
def pseudo_label_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    confidence: float = HIGH_CONFIDENCE,
    full_size: bool = False,
) -> DataFrame:
    """Adapt a model trained on K2 and KOI to TOI by pseudo-labelling high-confidence TOI candidates.

    The first random forest is trained on the cleaned, labelled K2 and KOI rows. Candidates whose top
    class probability exceeds `confidence` are added to the training set of a second forest. Returns every
    cleaned TOI candidate with both probabilities. Labelled TOI rows are held out from training;
    both forests' metrics on them are published as `pseudo_labelling`, to show whether it helped.
    """

    def load_signals(catalog: CatalogConfig) -> DataFrame:
        cleaned_df = clean_catalog(
            select_signal_columns(
                read_catalog(spark, data_dir, catalog), catalog.source
            ),
            catalog,
        ).kept
        label = keyword_label(get_disposition(cleaned_df, catalog.source))
        source = F.lit(catalog.source)
        split = F.when(label.isNull(), "candidate").otherwise(
            "test" if catalog.source == "toi" else "train"
        )
        source_df = cleaned_df.select(
            source.alias(SOURCE_COL),
            ROW_ID_COL,
            label.alias(LABEL_COL),
            split.alias("split"),
            *mapped_features(cleaned_df, catalog.source),
        )
        return (
            source_df if catalog.source == "toi" else source_df.where("split = 'train'")
        )

    signals_df = union_all(
        map_concurrently(spark, load_signals, CATALOGS.values())
    ).withColumn(SIGNAL_ID, F.struct(SOURCE_COL, ROW_ID_COL))
    experiment = Experiment.on_split(signals_df, SIGNAL_ID, FEATURES)
    learner = base_learners(full_size)["random_forest"]

    first_probability = F.col("first_probability")
    is_candidate = F.col("split") == "candidate"
    is_confident_candidate = is_candidate & (
        F.greatest(first_probability, 1 - first_probability) > confidence
    )
    first_pass_df = learner.fit(experiment.train).score(
        experiment.rows, "first_probability"
    )
    first_pass_df = materialize(
        first_pass_df.withColumn(
            LABEL_COL,
            F.when(is_confident_candidate, prediction(first_probability)).otherwise(
                F.col(LABEL_COL)
            ),
        )
    )
    augmented_train = replace(experiment.examples, rows=first_pass_df).where(
        is_confident_candidate | (F.col("split") == "train")
    )
    scored_df = learner.fit(augmented_train).score(first_pass_df, "second_probability")

    metrics = compute_split_metrics(
        unpivot_predictions(
            scored_df.where("split = 'test'"),
            ["first_probability", "second_probability"],
        )
    )
    with resolve_output_folder(spark, out_dir).publishing(
        "pseudo_labelling"
    ) as version:
        version.write_json("settled_toi_metrics.json", metrics)
    return scored_df.where(is_candidate).select(
        f"{SIGNAL_ID}.{ROW_ID_COL}",
        "first_probability",
        F.col(LABEL_COL).alias("pseudo_label"),
        F.col("second_probability").alias(PROBABILITY_COL),
        prediction(F.col("second_probability")).alias("prediction"),
    )
