"""Union the five event tables so that they share a single aggregation and shuffle.

Each row is tagged with an integer ``source`` id. Patient records can be unioned in as an extra
source, which lets an aggregation check whether a key is a known patient without a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from costloom.schema import EVENT_SOURCES, PATIENT_KEY
from costloom.session import union_all
from costloom.sources.tables import Tables, read_with_declared_schema

_PATIENT_SOURCE_ID = len(EVENT_SOURCES)


def read_events(tables: Tables, *columns: str) -> DataFrame:
    """Read all events with their ``source`` id, raw ``patientid`` and the given columns."""
    return union_all(
        read_with_declared_schema(
            tables, source.table, source.key, *columns
        ).selectExpr(
            f"{source_id} AS source", f"{source.key} AS {PATIENT_KEY}", *columns
        )
        for source_id, source in enumerate(EVENT_SOURCES)
    )


def read_patients_as_events(tables: Tables, *columns: str) -> DataFrame:
    """Read patient records with a non-null id, using the same schema as ``read_events``."""
    patients_df = read_with_declared_schema(tables, "patients", "id", *columns).filter(
        "id IS NOT NULL"
    )
    return patients_df.selectExpr(
        f"{_PATIENT_SOURCE_ID} AS source", f"id AS {PATIENT_KEY}", *columns
    )


def read_patient_ids(tables: Tables) -> DataFrame:
    """Return the distinct ``patientid`` values of known patients."""
    return read_patients_as_events(tables).select(PATIENT_KEY).distinct()


def feature_count_aggs() -> list[Column]:
    """Return one row count aggregate per source, aliased to its feature name."""
    return [
        expr(f"count_if(source = {source_id}) AS {source.feature}")
        for source_id, source in enumerate(EVENT_SOURCES)
    ]


def is_known() -> Column:
    """Return an aggregate, ``known``, that is true if the group contains a patient record."""
    return expr(f"max(source) = {_PATIENT_SOURCE_ID} AS known")


def explode_sources() -> Column:
    """Return an expression that explodes each row into one row per event ``source`` id."""
    return expr(f"explode(sequence(0, {len(EVENT_SOURCES) - 1})) AS source")


def table_name() -> Column:
    """Return an expression that maps a ``source`` id to its ``table_name``."""
    names_sql = ", ".join(f"'{source.table}'" for source in EVENT_SOURCES)
    return expr(f"array({names_sql})[source] AS table_name")
