"""Fit multiple boosted-tree models on one dataset, sharing every pass over the data."""

from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from costloom.boosting.cells import AggregatedExamples
from costloom.boosting.edges import learned_edges, get_model_bin_edges
from costloom.boosting.learners import (
    EvalMetrics,
    LeafRefitLearner,
    Plan,
    BoostingLearner,
)
from costloom.boosting.model import TreeModel
from costloom.boosting.predict import with_prediction
from costloom.errors import NoExamplesError
from costloom.operators.splits import SPLIT_COLUMN
from costloom.schema import FEATURES, LABEL


class FitResult(NamedTuple):
    """A fitted model and, if it was validated, its metrics for each round until training stopped."""

    model: TreeModel
    trees_kept: int
    curve: Sequence[EvalMetrics]


class Trainer:
    """Fits models on examples with finite labels, assigned to splits or folds by ``group``.

    Plans may train on the ``fitted`` groups and validate on the ``held_out`` groups. Rows in any
    other group are filtered out, so they cannot leak into a model. See the ``edges`` module for
    how candidate split thresholds are chosen.
    """

    def __init__(
        self,
        examples: DataFrame,
        features: Sequence[str] = FEATURES,
        label: str = LABEL,
        group: str = SPLIT_COLUMN,
        fitted: Sequence[Hashable] = ("train",),
        held_out: Sequence[Hashable] = (),
    ):
        self._inputs = tuple(examples.select(*features).dtypes)
        find_edges = partial(learned_edges, types=[dtype for _, dtype in self._inputs])
        self._cells = AggregatedExamples(
            examples, features, label, group, fitted, held_out, find_edges
        )
        self._sequences: dict[Plan, BoostingLearner] = {}

    def fit(self, plan: Plan) -> FitResult:
        """Fit one model."""
        return self.fit_all({plan: plan})[plan]

    def fit_all[K](self, plans: Mapping[K, Plan]) -> dict[K, FitResult]:
        """Fit several models together, using only as many passes as the longest fit needs."""
        results = {
            key: result
            for finished in self.fit_each(plans)
            for key, result in finished.items()
        }
        return {key: results[key] for key in plans}

    def fit_each[K](self, plans: Mapping[K, Plan]) -> Iterator[dict[K, FitResult]]:
        """Like ``fit_all``, but yield the models as they finish.

        With otherwise equal hyperparameters, a shorter model is a prefix of a longer one, so such
        plans share one sequence of trees, both within and across calls.
        """
        pending = {key: (plan, self._sequence(plan)) for key, plan in plans.items()}
        with self._cells.cached():
            while pending:
                finished = {
                    key: result
                    for key, job in pending.items()
                    if (result := self._cut(*job))
                }
                pending = {
                    key: job for key, job in pending.items() if key not in finished
                }
                if finished:
                    yield finished
                else:
                    self._cells.teach(
                        list(dict.fromkeys(learner for _, learner in pending.values()))
                    )

    def _sequence(self, plan: Plan) -> BoostingLearner:
        if self._cells.size(plan.train) == 0:
            raise NoExamplesError(f"there is no example to train on in {plan.train}")
        if plan.sequence() not in self._sequences:
            self._sequences[plan.sequence()] = BoostingLearner(self._cells, plan)
        return self._sequences[plan.sequence()]

    def _cut(self, plan: Plan, learner: BoostingLearner) -> FitResult | None:
        """Return the plan's result if its stopping criterion has been met, otherwise ``None``."""
        if not learner.validated:
            has_enough_trees = len(learner.trees) >= plan.n_estimators
            return (
                self._first_trees(learner, plan.n_estimators, 0)
                if has_enough_trees
                else None
            )
        best_round = 1
        for round_no, metrics in enumerate(learner.curve, 1):
            if metrics.val_rmse < learner.curve[best_round - 1].val_rmse:
                best_round = round_no
            if round_no in (best_round + plan.patience, plan.n_estimators):
                return self._first_trees(learner, best_round, round_no)
        return None

    def _first_trees(
        self, learner: BoostingLearner, num_trees: int, num_eval_rounds: int
    ) -> FitResult:
        nodes = tuple(node for tree in learner.trees[:num_trees] for node in tree)
        model = TreeModel(self._inputs, learner.base_score, nodes)
        return FitResult(model, num_trees, learner.curve[:num_eval_rounds])


def extend_model(
    model: TreeModel,
    examples: DataFrame,
    plan: Plan,
    features: Sequence[str] = FEATURES,
) -> TreeModel:
    """Return the model extended with new trees fitted to its residuals on the examples."""
    scored_df = with_prediction(examples, model, "old_prediction")
    residuals_df = scored_df.withColumn("residual", col(LABEL) - col("old_prediction"))
    trainer = Trainer(
        residuals_df, features, "residual", fitted=plan.train, held_out=plan.validate
    )
    return model.followed_by(trainer.fit(replace(plan, base_score=0.0)).model)


def refit_leaves(
    model: TreeModel, examples: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[TreeModel, dict[tuple[int, int], int]]:
    """Refit leaf values on all examples; return the model and example counts by (tree, leaf)."""
    missing_features = sorted(
        model.split_features() - {feature.lower() for feature in features}
    )
    literal_cols = {
        SPLIT_COLUMN: lit("train"),
        **dict.fromkeys(missing_features, lit(None).cast("double")),
    }
    train_df = examples.withColumns(literal_cols)
    all_features = [*features, *missing_features]
    cells = AggregatedExamples(
        train_df,
        all_features,
        LABEL,
        SPLIT_COLUMN,
        ["train"],
        [],
        lambda _: get_model_bin_edges(model, all_features),
    )
    learner = LeafRefitLearner(cells, model, ["train"])
    with cells.cached():
        while learner.remaining:
            cells.teach([learner])
    return replace(model, nodes=tuple(learner.nodes)), learner.leaf_sizes
