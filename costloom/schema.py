"""Names and declared schemas of the tables that the jobs read and write."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


class EventSource(NamedTuple):
    """An event table, its patient key, and the feature that counts its rows."""

    table: str
    key: str
    feature: str


EVENT_SOURCES = (
    EventSource("claims", "patientid", "claimcount"),
    EventSource("immunizations", "patient", "immunizationcount"),
    EventSource("encounters", "patient", "encountercount"),
    EventSource("medications", "patient", "medicationcount"),
    EventSource("patient_procedures", "patient", "procedurecount"),
)


def get_source_aliases(table: str) -> tuple[str, ...]:
    """Return the accepted names for a source, with the canonical name first."""
    return (table, "procedures") if table == "patient_procedures" else (table,)


PATIENT_KEY = "patientid"
FEATURES = tuple(source.feature for source in EVENT_SOURCES)
LABEL = "healthcare_coverage"

PREPARED_TABLE = "prepared_patient_data"
FEATURE_TABLE = "prepared_patient_data_features"
PREDICTIONS_TABLE = "model_predictions"
MODEL_NAME = "patient-cost-model"
EXPERIMENT_NAME = "patient-cost-model"
SEED = 42

# Declared CSV schemas of the six patient data sources.
CSV_SCHEMAS = {
    "patients": make_schema(
        id=STRING,
        birthdate=DATE,
        deathdate=DATE,
        marital=STRING,
        race=STRING,
        ethnicity=STRING,
        gender=STRING,
        zip=STRING,
        county=STRING,
        healthcare_expenses=DOUBLE,
        healthcare_coverage=DOUBLE,
    ),
    "claims": make_schema(
        claim_id=BIGINT,
        patientid=STRING,
        encounter_id=BIGINT,
        start_at=TIMESTAMP,
        code=STRING,
        amount=DOUBLE,
        claim_status=STRING,
        note=STRING,
    ),
    "encounters": make_schema(
        encounter_id=BIGINT,
        patient=STRING,
        start_at=TIMESTAMP,
        stop_at=TIMESTAMP,
        code=STRING,
        amount=DOUBLE,
        encounterclass=STRING,
    ),
    "immunizations": make_schema(
        patient=STRING,
        encounter_id=BIGINT,
        start_at=TIMESTAMP,
        code=STRING,
        amount=DOUBLE,
        description=STRING,
    ),
    "medications": make_schema(
        patient=STRING,
        encounter_id=BIGINT,
        start_at=TIMESTAMP,
        stop_at=TIMESTAMP,
        code=STRING,
        amount=DOUBLE,
        description=STRING,
    ),
    "patient_procedures": make_schema(
        patient=STRING,
        encounter_id=BIGINT,
        start_at=TIMESTAMP,
        stop_at=TIMESTAMP,
        code=STRING,
        amount=DOUBLE,
        description=STRING,
    ),
}

# Columns that store a serialized boosted-tree model in a single row.
MODEL_COLUMNS = {
    "model_inputs": ArrayType(make_schema(input_name=STRING, input_type=STRING)),
    "base_score": DOUBLE,
    "nodes": ArrayType(
        make_schema(
            tree_no=INT,
            node_no=INT,
            feature=STRING,
            threshold=DOUBLE,
            left_no=INT,
            right_no=INT,
            missing_left=BOOLEAN,
            gain=DOUBLE,
            leaf_value=DOUBLE,
        )
    ),
}

TABLE_SCHEMAS = {
    **{
        name: StructType([*schema.fields, StructField("loaded_at", TIMESTAMP)])
        for name, schema in CSV_SCHEMAS.items()
    },
    "csv_lines": make_schema(
        delivery_id=BIGINT, table_name=STRING, line_no=BIGINT, line_text=STRING
    ),
    "experiments": make_schema(
        experiment_id=BIGINT,
        experiment_name=STRING,
        lifecycle=STRING,
        created_at=TIMESTAMP,
    ),
    "runs": make_schema(
        run_id=STRING,
        experiment_id=BIGINT,
        search_id=BIGINT,
        run_status=STRING,
        lifecycle=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        error_text=STRING,
    ),
    "run_params": make_schema(run_id=STRING, param=STRING, param_value=STRING),
    "run_metrics": make_schema(
        run_id=STRING,
        metric=STRING,
        step=BIGINT,
        metric_value=DOUBLE,
        logged_at=TIMESTAMP,
    ),
    "run_models": make_schema(
        run_id=STRING, **MODEL_COLUMNS, input_example=ArrayType(STRING)
    ),
    "model_versions": make_schema(
        model_name=STRING,
        version_no=BIGINT,
        run_id=STRING,
        source_uri=STRING,
        version_status=STRING,
        created_at=TIMESTAMP,
        **MODEL_COLUMNS,
    ),
}
