"""Build the prepared patient data: patient records enriched with event counts per source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from costloom.features.events import (
    read_events,
    feature_count_aggs,
    is_known,
    read_patients_as_events,
)
from costloom.functions.values import is_finite
from costloom.operators.ranking import get_latest_rows
from costloom.operators.skew import lookup_join
from costloom.operators.splits import SPLIT_COLUMN, assign_split
from costloom.schema import FEATURES, PATIENT_KEY, LABEL, PREPARED_TABLE
from costloom.sources.tables import Tables, read_with_declared_schema
from costloom.sources.warehouse import Warehouse

SPLITS_TABLE = "training_splits"
PATIENT_COLUMNS = (
    "birthdate",
    "deathdate",
    "marital",
    "race",
    "ethnicity",
    "gender",
    "zip",
    "healthcare_expenses",
    LABEL,
)


def read_patient_records(tables: Tables, *columns: str) -> DataFrame:
    """Read ``patientid`` and the given patient columns, keeping duplicates and null ids."""
    return read_with_declared_schema(
        tables, "patients", "id", *columns
    ).withColumnRenamed("id", PATIENT_KEY)


def get_latest_patients(tables: Tables) -> DataFrame:
    """Return the most recently loaded record for each patient."""
    patients_df = read_with_declared_schema(tables, "patients").filter("id IS NOT NULL")
    return get_latest_rows(patients_df, ["id"], ["loaded_at"])


def count_events_by_key(tables: Tables) -> DataFrame:
    """Count events per source for every key with events, whether or not it is a known patient."""
    return (
        read_events(tables)
        .filter(f"{PATIENT_KEY} IS NOT NULL")
        .groupBy(PATIENT_KEY)
        .agg(*feature_count_aggs())
    )


def count_events_for_all_keys(tables: Tables) -> DataFrame:
    """Return event counts and a ``known`` patient flag for every key in any of the six sources."""
    combined_df = (
        read_events(tables)
        .filter(f"{PATIENT_KEY} IS NOT NULL")
        .unionByName(read_patients_as_events(tables))
    )
    return combined_df.groupBy(PATIENT_KEY).agg(*feature_count_aggs(), is_known())


def build_patient_features(tables: Tables) -> DataFrame:
    """Return one row per known patient with the five event counts."""
    return count_events_for_all_keys(tables).filter("known").drop("known")


def with_counts(df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left join event counts on ``patientid``, filling in zeros for null or unmatched keys."""
    return lookup_join(df, counts_df, [PATIENT_KEY]).fillna(0, list(FEATURES))


def prepare_patients(tables: Tables) -> DataFrame:
    """Return one row per patient record, with ten patient columns and the five event counts."""
    return with_counts(
        read_patient_records(tables, *PATIENT_COLUMNS), count_events_by_key(tables)
    )


def prepare(warehouse: Warehouse, sources: Tables | None = None) -> None:
    """Overwrite the prepared table from the six sources, read from the warehouse by default."""
    warehouse.replace(PREPARED_TABLE, prepare_patients(sources or warehouse))


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows usable as training examples: those with a non-null id and a finite label."""
    return df.filter(isnotnull(PATIENT_KEY) & is_finite(LABEL))


def build_examples(tables: Tables, *columns: str) -> DataFrame:
    """Return labelled patient records with the label, the given columns and the event counts."""
    return with_counts(
        filter_labelled(read_patient_records(tables, LABEL, *columns)),
        count_events_by_key(tables),
    )


def with_split(df: DataFrame) -> DataFrame:
    """Add a ``split_name`` column, assigned by patient id."""
    return df.withColumn(SPLIT_COLUMN, assign_split(PATIENT_KEY))


def write_splits(warehouse: Warehouse, sources: Tables | None = None) -> None:
    """Overwrite the train, validation and test sets, partitioned by split."""
    examples_df = with_split(build_examples(sources or warehouse)).select(
        PATIENT_KEY, *FEATURES, LABEL, SPLIT_COLUMN
    )
    warehouse.replace_divided(SPLITS_TABLE, examples_df, SPLIT_COLUMN)
