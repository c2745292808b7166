"""Forecast each patient's billed claims from prior-year event counts, with an out-of-time test."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from costloom.boosting.learners import Plan
from costloom.boosting.predict import with_prediction
from costloom.boosting.trainer import Trainer
from costloom.features import events
from costloom.features.prepare import filter_labelled, read_patient_records
from costloom.functions.utc import in_years, utc_year
from costloom.functions.values import is_finite, coalesce_zero
from costloom.schema import FEATURES, PATIENT_KEY, LABEL
from costloom.session import materialize
from costloom.sources.tables import Tables, read_with_declared_schema


def build_yearly_examples(tables: Tables, first_year: int, last_year: int) -> DataFrame:
    """Return event counts and next year's billed amount per labelled patient and year with events."""
    yearly_events = (
        events.read_events(tables, "start_at")
        .filter(in_years("start_at", first_year, last_year))
        .select(PATIENT_KEY, utc_year("start_at").alias("year"), "source")
    )
    next_year_claims = (
        read_with_declared_schema(tables, "claims", PATIENT_KEY, "start_at", "amount")
        .filter(
            in_years("start_at", first_year + 1, last_year + 1) & is_finite("amount")
        )
        .select(PATIENT_KEY, (utc_year("start_at") - 1).alias("year"), "amount")
    )
    return (
        yearly_events.unionByName(next_year_claims, allowMissingColumns=True)
        .groupBy(PATIENT_KEY, "year")
        .agg(
            *events.feature_count_aggs(),
            coalesce_zero(F.sum("amount")).alias("next_year_amount")
        )
        .filter(greatest(*FEATURES) > 0)
        .join(
            filter_labelled(read_patient_records(tables, LABEL))
            .select(PATIENT_KEY)
            .distinct(),
            PATIENT_KEY,
        )
    )


def backtest(
    tables: Tables, train_year: int, n_estimators: int = 10, max_depth: int = 3
) -> DataFrame:
    """Fit on one year's examples and return forecasts and actuals for the next year's examples."""
    examples = materialize(build_yearly_examples(tables, train_year, train_year + 1))
    trainer = Trainer(
        examples, label="next_year_amount", group="year", fitted=(train_year,)
    )
    model = trainer.fit(Plan(n_estimators, max_depth, train=(train_year,))).model
    forecasts = with_prediction(examples.filter(col("year") == train_year + 1), model)
    actual_amount = F.round("next_year_amount", 2).alias("actual_amount")
    return forecasts.select(PATIENT_KEY, actual_amount, "prediction")
