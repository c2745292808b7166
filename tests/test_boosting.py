import math
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, lit

from costloom.boosting import cells, edges
from costloom.boosting.learners import Plan
from costloom.boosting.model import Node, TreeModel, flatten
from costloom.boosting.predict import explode_predictions, with_prediction
from costloom.boosting.trainer import Trainer, extend_model
from costloom.errors import JobError, NoExamplesError
from costloom.operators.metrics import rmse
from costloom.schema import LABEL
from tests import brute_force
from tests.odd_tables import random_tree
from tests.support import (
    LARGE_SCALE_CONF,
    MANY_PARTITIONS_CONF,
    bytes_collected_per_node,
    get_executed_plan,
    settings,
    tasks_per_pass,
)

FEATURE_COLUMNS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def examples(spark):
    """Build examples with a noisy label based on count a, double b, and whether b is missing."""
    df = spark.range(3000).selectExpr(
        "id",
        "pmod(hash(id, 1), 20) AS a",
        "CASE id % 11 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE hash(id, 2) / 2e9 END AS b",
        "7 AS c",
        "array('train', 'val', 'test')[id % 3] AS split_name",
    )
    label_expr = "10 * a + coalesce(nanvl(50 * b, NULL), 300) + hash(id, 3) / 2e7"
    return df.withColumn(LABEL, expr(label_expr))


def error(examples, model, split):
    split_df = examples.filter(col("split_name") == split)
    return with_prediction(split_df, model).agg(rmse(LABEL)).first()[0]


@pytest.mark.parametrize("trees", [0, 3, 60])
def test_sql_and_numpy_predictions_match_reference_tree_traversal(spark, trees):
    rng = random.Random(trees)
    features = ["A", "b", "absent", "text", LABEL]
    nodes = [
        Node(*node) for i in range(trees) for node in random_tree(rng, i, features)
    ]
    model = TreeModel((), -1.5, tuple(nodes))
    values = [None, math.nan, math.inf, -math.inf, 0.0, 2.5, 3.0]
    inputs = [(a, b, "1", 1.0) for a in (None, 0, 3, 99) for b in values]
    df = spark.createDataFrame(inputs, f"a int, B double, text string, {LABEL} double")

    expected = [brute_force.predict(model, {"a": a, "b": b}) for a, b, *_ in inputs]
    scored_df = with_prediction(df, model)
    assert [row.prediction for row in scored_df.collect()] == expected
    assert [
        row.prediction for row in explode_predictions(df, [model]).collect()
    ] == expected
    assert ("ArrowEvalPython" in get_executed_plan(scored_df)) == (trees == 60)


def test_respects_depth_and_leaf_limits_and_short_model_is_prefix_of_long(examples):
    plans = {
        "short": Plan(2, 4, 5),
        "long": Plan(4, 4, 5),
        "full": Plan(2, 3),
        "one": Plan(1, 2, 1),
    }
    fits = Trainer(examples, FEATURE_COLUMNS).fit_all(plans)
    for name, plan in plans.items():
        trees = fits[name].model.trees()
        assert len(trees) == plan.n_estimators
        assert {sum(node.feature is None for node in tree) for tree in trees} == {
            plan.leaf_limit
        }
        assert (
            max(flatten(tree, FEATURE_COLUMNS).depth for tree in trees)
            <= plan.max_depth
        )
    assert fits["long"].model.trees()[:2] == fits["short"].model.trees()
    assert fits["full"].model.inputs == (("a", "int"), ("b", "double"), ("c", "int"))


def test_early_stopping_keeps_best_model_and_reports_correct_learning_curve(examples):
    fit = Trainer(examples, FEATURE_COLUMNS, held_out=["val"]).fit(
        Plan(100, 3, validate=("val",))
    )
    train_rmse, val_rmse = zip(*fit.curve, strict=True)
    assert len(fit.curve) == fit.trees_kept + 5 < 100
    assert val_rmse.index(min(val_rmse)) + 1 == fit.trees_kept == len(fit.model.trees())
    assert list(train_rmse) == sorted(train_rmse, reverse=True)
    measured_rmse = [error(examples, fit.model, split) for split in ("train", "val")]
    assert list(fit.curve[fit.trees_kept - 1]) == pytest.approx(measured_rmse, rel=1e-9)
    # The noise has a standard deviation of 62; ignoring missingness would give an RMSE above 110.
    assert error(examples, fit.model, "test") < 70


@pytest.mark.parametrize(
    "inputs", [FEATURE_COLUMNS, ["a"]], ids=["small cells", "large cells"]
)
def test_model_does_not_depend_on_partitions_or_snapshots(
    spark, examples, monkeypatch, inputs
):
    baseline_model = Trainer(examples, inputs).fit(Plan(3, 3)).model
    monkeypatch.setattr(cells, "_TREES_PER_SNAPSHOT", 1)
    monkeypatch.setattr(cells, "_LONGEST_LINEAGE", 1)
    monkeypatch.setattr(cells, "_FAN_IN", 2)
    with settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "6"}
    ):
        assert (
            Trainer(examples.repartition(5), inputs).fit(Plan(3, 3)).model
            == baseline_model
        )


def test_fit_recovers_from_cache_eviction_before_every_pass(
    spark, examples, monkeypatch
):
    plan = Plan(8, 2)
    original_teach = cells.AggregatedExamples.teach
    baseline_model = Trainer(examples, FEATURE_COLUMNS).fit(plan).model

    def teach_after_eviction(self, learners):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        original_teach(self, learners)

    monkeypatch.setattr(cells.AggregatedExamples, "teach", teach_after_eviction)
    assert Trainer(examples, FEATURE_COLUMNS).fit(plan).model == baseline_model


@pytest.mark.usefixtures("as_if_huge")
def test_training_pass_collects_splits_instead_of_per_task_histograms(examples):
    assert (
        bytes_collected_per_node(
            lambda: Trainer(examples, FEATURE_COLUMNS).fit(Plan(2, 3))
        )
        < 200
    )


@pytest.mark.parametrize(
    ("cell_count", "tallying", "adding"),
    [(10, 1, 0), (20, 2, 1), (900, 3, 1), (1500, 5, 1)],
)
def test_tasks_per_pass_scale_with_cell_count_and_parallelism(
    spark, monkeypatch, cell_count, tallying, adding
):
    df = spark.range(3000).selectExpr(
        f"id % {cell_count} AS a", "'train' AS split_name", f"sin(id) * 1e3 AS {LABEL}"
    )

    def fit():
        return Trainer(df, ["a"]).fit(Plan(1, 2)).model

    baseline_model = fit()
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    with settings(spark, MANY_PARTITIONS_CONF | {cells.CELLS_PER_TASK_SETTING: "10"}):
        assert tasks_per_pass(spark, fit) == tallying + adding
        assert fit() == baseline_model


def test_fit_leaves_nothing_cached(spark, examples):
    Trainer(examples, FEATURE_COLUMNS).fit(Plan(8, 1))
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_held_out_rows_do_not_affect_model(examples):
    train_df = examples.filter("split_name = 'train'")
    fit_with_val = Trainer(examples, FEATURE_COLUMNS, held_out=["val"]).fit(
        Plan(2, 2, validate=("val",))
    )
    assert (
        fit_with_val.model == Trainer(train_df, FEATURE_COLUMNS).fit(Plan(2, 2)).model
    )


def test_gain_ties_are_broken_by_feature_order(spark):
    df = spark.range(200).selectExpr(
        "-id AS a", "id AS b", "'train' AS split_name", f"sin(id) * 1e3 AS {LABEL}"
    )
    model = Trainer(df, ["a", "b"]).fit(Plan(2, 3)).model
    assert model.split_features() == {"a"}


def test_heavy_tailed_count_splits_match_exhaustive_search(spark):
    counts = [*[i % 5 for i in range(600)], *range(5, 400), *range(2040, 2060)]
    labels = [100.0 * count + 1e6 * (count > 2050) for count in counts]
    df = spark.createDataFrame(
        list(zip(counts, labels, strict=True)), f"a long, {LABEL} double"
    )
    model = (
        Trainer(df.withColumn("split_name", lit("train")), ["a"]).fit(Plan(2, 2)).model
    )
    assert len(set(counts)) > 400 and model.nodes[0].threshold == 2051
    expected = brute_force.boost(list(zip(counts)), labels, trees=2, depth=2)
    assert [
        brute_force.predict(model, {"a": count}) for count in counts
    ] == pytest.approx(expected)


def test_continuous_bin_edges_use_same_grid_for_any_row_count(spark):
    def get_bin_edges(n_rows):
        df = spark.range(n_rows).selectExpr(
            f"array(100 + 900 * id / {n_rows}) AS inputs"
        )
        return set(edges.learned_edges(df, ["double"])[0])

    assert get_bin_edges(50) < get_bin_edges(5_000) == get_bin_edges(50_000)


def test_high_cardinality_integer_feature_is_rejected_instead_of_rebinned(
    spark, monkeypatch
):
    monkeypatch.setattr(edges, "_MOST_EDGES", 10)
    with pytest.raises(JobError, match="cast it to double"):
        edges.learned_edges(
            spark.range(11).selectExpr("array(double(id)) AS inputs"), ["bigint"]
        )


def test_long_fit_does_not_grow_checkpoint_dir(spark, examples):
    trainer = Trainer(examples, FEATURE_COLUMNS)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    paths_before = set(checkpoint_dir.iterdir())
    trainer.fit(Plan(14, 1))
    assert set(checkpoint_dir.iterdir()) <= paths_before


def test_constant_labels_give_trees_without_splits(examples):
    model = (
        Trainer(examples.withColumn(LABEL, lit(0.0)), FEATURE_COLUMNS)
        .fit(Plan(2, 3))
        .model
    )
    assert (model.base_score, model.split_features()) == (0.0, set())


def test_extend_model_preserves_existing_trees_and_reduces_error(examples):
    base_model = TreeModel((("A", "int"),), 5.0, (Node(7, 0, leaf_value=1.0),))
    extended = extend_model(base_model, examples, Plan(3, 2), FEATURE_COLUMNS)
    assert [tree[0].tree_no for tree in extended.trees()] == [7, 8, 9, 10]
    assert (extended.base_score, extended.nodes[:1]) == (
        base_model.base_score,
        base_model.nodes,
    )
    assert error(examples, extended, "train") < error(examples, base_model, "train") / 2


def test_empty_training_set_raises(examples):
    with pytest.raises(NoExamplesError):
        Trainer(examples.filter("split_name = 'test'"), FEATURE_COLUMNS).fit(Plan(1, 1))
