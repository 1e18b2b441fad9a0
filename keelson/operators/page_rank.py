"""PageRank on a graph whose transition matrix is given as a sum of products of sparse matrices.

Each product is a transition chain. A single-matrix chain is a plain edge list. A longer chain
propagates scores through intermediate nodes, representing a dense block of edges without
materializing them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from keelson.operators.events import union_by_name
from keelson.operators.skew import HotKeys
from keelson.sources.scratch import Scratch

DAMPING = 0.85
CHECKPOINT_INTERVAL = 5


class TransitionMatrix:
    """A sparse matrix holding the ``share`` of each ``node``'s score sent to each ``target``."""

    def __init__(self, entries: DataFrame, scratch: Scratch):
        self.entries = scratch.stage(entries)
        self._hubs = HotKeys(self.entries, ["node"])

    def carry(self, scores: DataFrame) -> DataFrame:
        """Return the unaggregated score contributions, keyed by destination node."""
        joined = self._hubs.join(self.entries, scores)
        return joined.selectExpr("target AS node", "score * share AS score")


TransitionChain = Sequence[TransitionMatrix]


def page_rank(
    nodes: DataFrame,
    chains: Sequence[TransitionChain],
    iterations: int,
    scratch: Scratch,
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` after ``iterations``, starting from 1.

    Every node must have an incoming edge. Scores are checkpointed every few iterations to bound
    both the plan size and the recomputation after an executor loss. With multiple chains the plan
    would double on each iteration, so scores are checkpointed every time.
    """
    checkpoint_interval = CHECKPOINT_INTERVAL if len(chains) == 1 else 1
    damped_score = 1 - DAMPING + DAMPING * F.sum("score")
    scores = nodes.withColumn("score", lit(1.0))
    for iteration in range(iterations):
        if iteration and iteration % checkpoint_interval == 0:
            scores = scratch.stage(scores)
        contributions = union_by_name(
            [_propagate_scores(chain, scores) for chain in chains]
        )
        scores = contributions.groupBy("node").agg(damped_score.alias("score"))
    return scores


def _propagate_scores(chain: TransitionChain, scores: DataFrame) -> DataFrame:
    *leading_matrices, last_matrix = chain
    for matrix in leading_matrices:
        scores = matrix.carry(scores).groupBy("node").agg(F.sum("score").alias("score"))
    return last_matrix.carry(scores)
