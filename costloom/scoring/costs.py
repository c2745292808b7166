"""Predicted insurer cost by geographic area, based on each patient's latest record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, grouping_id

from costloom.boosting.model import TreeModel
from costloom.boosting.predict import with_prediction
from costloom.features.prepare import get_latest_patients, count_events_by_key
from costloom.functions.values import finite_or_null, coalesce_unknown, coalesce_zero
from costloom.operators.ranking import get_top_n_rows
from costloom.schema import FEATURES, PATIENT_KEY, LABEL
from costloom.sources.tables import Tables


def score_patients(tables: Tables, model: TreeModel) -> DataFrame:
    """Return one scored row per patient, replacing a null county or zip with ``unknown``."""
    patients_df = get_latest_patients(tables).withColumnRenamed("id", PATIENT_KEY)
    features_df = patients_df.join(
        count_events_by_key(tables), PATIENT_KEY, "left"
    ).fillna(0, list(FEATURES))
    area_columns = {name: coalesce_unknown(name) for name in ("county", "zip")}
    return with_prediction(features_df, model).withColumns(area_columns)


def get_costliest_patients(scored_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` living patients by predicted cost in each county."""
    living_df = scored_df.filter("deathdate IS NULL").select(
        "county", PATIENT_KEY, "prediction"
    )
    top_df = get_top_n_rows(
        living_df, ["county"], [desc("prediction"), PATIENT_KEY], top_n
    )
    return top_df.select("county", "place", PATIENT_KEY, "prediction")


def cost_by_area(scored_df: DataFrame) -> DataFrame:
    """Roll up predicted and actual costs by zip code, by county and overall."""
    actual_cost = finite_or_null(LABEL)
    totals_df = scored_df.rollup("county", "zip").agg(
        grouping_id().alias("rolled_up"),
        count("*").alias("patient_count"),
        F.sum("prediction").alias("predicted_total"),
        count(actual_cost).alias("labelled_count"),
        coalesce_zero(F.sum(actual_cost)).alias("actual_total"),
    )
    level_sql = "CASE rolled_up WHEN 0 THEN 'zip' WHEN 1 THEN 'county' ELSE 'total' END"
    report_df = totals_df.selectExpr(
        f"{level_sql} AS area_level", "* EXCEPT (rolled_up)"
    )
    return report_df.fillna("all", ["county", "zip"])
