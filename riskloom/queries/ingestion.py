"""CSV ingestion and export queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.ingestion import export_histories, ingest_extracts, upsert_extracts
from riskloom.queries.inputs import table_paths
from riskloom.session import new_temp_path
from riskloom.sources.csv_tables import with_file_position
from riskloom.sources.tables import table_path


def ingest_snapshot_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV extract lines using each file's header and validate them against the snapshot schema."""
    parsed_lines = ingest_extracts(
        spark, table_path(data_dir, "extract_lines"), new_temp_path(spark, "ingest")
    )
    return parsed_lines.select(
        "file_id",
        "line_no",
        "status",
        "patient_id",
        "snapshot_date",
        "county_fips",
        "county",
        "past_encounter_count_12m",
        "past_medication_to_encounter_ratio",
        "current_clinical_concept_count",
    )


def upsert_snapshot_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert extracts into the stored snapshots, keeping the latest record per patient and snapshot date."""
    input_paths = table_paths(data_dir, "patient_snapshots", "extract_lines")
    return upsert_extracts(spark, *input_paths, new_temp_path(spark, "upsert")).select(
        "patient_id",
        "snapshot_date",
        "action",
        "file_id",
        "line_no",
        "county",
        "past_encounter_count_12m",
        "current_encounter_count_12m",
    )


def export_sorted_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshots as sorted CSV and read each row back with its position across the output files."""
    exported = export_histories(
        spark, table_path(data_dir, "patient_snapshots"), new_temp_path(spark, "export")
    )
    output_columns = [
        "patient_id",
        "snapshot_date",
        "census_tract_geoid",
        "gender",
        "county",
        "past_encounter_count_12m",
        "past_medication_to_encounter_ratio",
    ]
    numbered = with_file_position(
        exported, ["row_id", *output_columns], "sort_position"
    )
    return numbered.select("row_id", "sort_position", *output_columns)
