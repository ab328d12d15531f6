"""Discover the catalogue files in each delivery and read them into a common schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsieve.domain.catalogs import CATALOGS
from starsieve.domain.features import SOURCE_COL
from starsieve.functions.numbers import parse_number
from starsieve.jobs import job
from starsieve.sources.deliveries import (
    cell_text,
    with_column_evaluated_once,
    get_field_index,
    explode_records,
    read_deliveries,
    parse_usable_files,
)
from starsieve.sources.folders import resolve_output_folder

# Folders to search for catalogue files, in priority order.
CATALOG_FOLDERS = ("cleaned_datasets", "data/sanitized", "datasets")
# Output column name and parser for each of a catalogue's first five alias lists.
COMMON_COLUMNS = {
    "object_key": cell_text,
    "disposition": cell_text,
    "orbital_period": parse_number,
    "planet_radius": parse_number,
    "equilibrium_temp": parse_number,
}


def _read_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed files whose name matches a source, tagged with the first matching source."""
    file_name = F.lower("file_name")
    source = F.coalesce(
        *(
            F.when(file_name.rlike("|".join(catalog.file_name_hints)), source)
            for source, catalog in CATALOGS.items()
        )
    )
    return (
        read_deliveries(spark, data_dir)
        .withColumn(SOURCE_COL, source)
        .where(F.col(SOURCE_COL).isNotNull())
    )


def _build_header_mapping() -> Column:
    """Map the `logical_name` of each alias list of a file's source to the `physical_name` in its header."""
    aliases = F.coalesce(
        *(
            F.when(
                F.col(SOURCE_COL) == source,
                F.lit([list(names) for names in catalog.aliases]),
            )
            for source, catalog in CATALOGS.items()
        )
    )
    return F.transform(
        aliases,
        lambda names: F.struct(
            names[0].alias("logical_name"),
            F.get(F.array_intersect(names, "header"), 0).alias("physical_name"),
        ),
    )


def _read_candidate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_catalog_files(spark, data_dir).where(
        F.col("folder").isin(*CATALOG_FOLDERS) & F.col("file_name").endswith(".csv")
    )


def _select_preferred_files(usable_files: DataFrame) -> DataFrame:
    """Select the highest-priority file per delivery and source. Each task prunes its own rows before the shuffle."""
    folder_rank = F.array_position(F.lit(list(CATALOG_FOLDERS)), F.col("folder"))
    priority_window = Window.partitionBy("delivery_id", SOURCE_COL).orderBy(
        folder_rank, "file_id"
    )
    return usable_files.withColumn(
        "preference", F.row_number().over(priority_window)
    ).where("preference = 1")


@job
def discover_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-priority usable CSV file per delivery and source, skipping invalid files."""
    selected_files = _select_preferred_files(
        parse_usable_files(_read_candidate_files(spark, data_dir))
    )
    return selected_files.select(
        "delivery_id", SOURCE_COL, "file_id", "folder", "file_name", "row_count"
    )


@job
def union_discovered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of all discovered files into one table, mapping their columns to a common schema."""
    field_indices = F.transform(
        _build_header_mapping(), lambda entry: get_field_index(entry["physical_name"])
    )
    usable_files = parse_usable_files(_read_candidate_files(spark, data_dir))
    usable_files = with_column_evaluated_once(
        usable_files, "places", F.slice(field_indices, 1, len(COMMON_COLUMNS))
    )
    # Project the required fields first to reduce the data shuffled during file selection.
    projected_records = F.transform(
        "records",
        lambda record: F.transform(
            "places", lambda field_idx: F.get(record, field_idx)
        ),
    )
    projected_files = usable_files.select(
        "file_id",
        "delivery_id",
        "folder",
        SOURCE_COL,
        projected_records.alias("records"),
    )
    rows = explode_records(
        _select_preferred_files(projected_files), "file_id", "delivery_id", SOURCE_COL
    )
    parsed_cols = [
        parse(F.get("fields", i)).alias(name)
        for i, (name, parse) in enumerate(COMMON_COLUMNS.items())
    ]
    return rows.select("file_id", "row_no", "delivery_id", SOURCE_COL, *parsed_cols)


@job
def resolve_column_aliases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map the header of every usable catalogue file to logical names, and publish the mappings as JSON."""
    mappings = (
        parse_usable_files(_read_catalog_files(spark, data_dir))
        .select("file_id", SOURCE_COL, F.inline(_build_header_mapping()))
        .selectExpr(
            "file_id",
            "logical_name",
            SOURCE_COL,
            "physical_name",
            "physical_name IS NOT NULL AS found",
        )
    )
    with resolve_output_folder(spark, out_dir).publishing("column_mappings") as version:
        path = (version / "json").path
        mappings.write.json(path, ignoreNullFields=False)
    return spark.read.json(path, mappings.schema)
