"""Decision trees with random splits and leaf values, for tests that need no trained model."""

from cohortlens.operators.trees import ROOT, Node

NUM_FEATURES = 4
THRESHOLDS = (-1.0, 0.0, 0.5)


def build_random_tree(rng, max_depth, split_prob=1.0, position=ROOT):
    """Return nodes keyed by position, splitting with probability ``split_prob`` to ``max_depth``."""
    if position >= 2 ** max_depth or rng.random() >= split_prob:
        return {
            position: Node(0, position, value=rng.normal(), weight=rng.uniform(1, 9))
        }
    left, right = (
        build_random_tree(rng, max_depth, split_prob, 2 * position + offset)
        for offset in (0, 1)
    )
    weight = left[2 * position].weight + right[2 * position + 1].weight
    split_node = Node(
        0, position, rng.integers(NUM_FEATURES), rng.choice(THRESHOLDS), weight=weight
    )
    return {position: split_node, **left, **right}
