"""Brute-force reference implementations that process one character or example at a time."""

from collections import defaultdict
from fractions import Fraction
from math import isnan

from costloom.boosting.model import Node, TreeModel

_LEARNING_RATE = Fraction(3, 10)


def parse_csv_line(line: str) -> list[str | None] | None:
    """Parse a CSV line. Return None if a quoted field is unterminated or has trailing text."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain" if state == "start" else state
    return None if state == "quoted" else [field or None for field in fields]


def find_leaf(tree: list[Node], inputs: dict) -> Node:
    nodes_by_number = {node.node_no: node for node in tree}
    node = nodes_by_number[0]
    while node.feature is not None:
        value = inputs.get(node.feature.lower())
        go_left = (
            node.missing_left
            if value is None or isnan(value)
            else value < node.threshold
        )
        node = nodes_by_number[node.left_no if go_left else node.right_no]
    return node


def predict(model: TreeModel, inputs: dict) -> float:
    return model.base_score + sum(
        find_leaf(tree, inputs).leaf_value for tree in model.trees()
    )


def boost(
    inputs: list[tuple], labels: list[float], trees: int, depth: int
) -> list[float]:
    """Fit boosted trees by exhaustive split search and return each example's prediction."""
    labels = [Fraction(label) for label in labels]
    predictions = [sum(labels) / len(labels)] * len(labels)

    def grow_tree(
        indices: list[int], residuals: list[Fraction], remaining_depth: int
    ) -> None:
        def score(subset: list[int]) -> Fraction:
            return sum(residuals[i] for i in subset) ** 2 / (len(subset) + 1)

        best_gain, best_split = Fraction(1, 10**6), None
        for feature in range(len(inputs[0])) if remaining_depth else ():
            for threshold in sorted({inputs[i][feature] for i in indices})[1:]:
                left = [i for i in indices if inputs[i][feature] < threshold]
                right = [i for i in indices if inputs[i][feature] >= threshold]
                gain = score(left) + score(right) - score(indices)
                if gain > best_gain:
                    best_gain, best_split = gain, (left, right)
        for child_indices in best_split or ():
            grow_tree(child_indices, residuals, remaining_depth - 1)
        if best_split is None:
            leaf_value = (
                _LEARNING_RATE * sum(residuals[i] for i in indices) / (len(indices) + 1)
            )
            for i in indices:
                predictions[i] += leaf_value

    for _ in range(trees):
        residuals = [
            label - pred for label, pred in zip(labels, predictions, strict=True)
        ]
        grow_tree(list(range(len(labels))), residuals, depth)
    return [float(prediction) for prediction in predictions]


def refit_leaves(
    model: TreeModel, examples: list[dict], label_column: str
) -> list[tuple]:
    """Refit each leaf and return (tree_no, node_no, example_count, old_value, new_value) tuples."""
    residuals = [example[label_column] - model.base_score for example in examples]
    leaves = []
    for tree in model.trees():
        indices_by_leaf = defaultdict(list)
        for i, example in enumerate(examples):
            indices_by_leaf[find_leaf(tree, example)].append(i)
        for leaf in (node for node in tree if node.feature is None):
            new_value = (
                0.3
                * sum(residuals[i] for i in indices_by_leaf[leaf])
                / (len(indices_by_leaf[leaf]) + 1)
            )
            leaves.append(
                (
                    leaf.tree_no,
                    leaf.node_no,
                    len(indices_by_leaf[leaf]),
                    leaf.leaf_value,
                    new_value,
                )
            )
            for i in indices_by_leaf[leaf]:
                residuals[i] -= new_value
    return leaves
