"""Synchronous label propagation (Raghavan, Albert and Kumara, 2007), computed incrementally from label changes.

Every vertex starts with its own id as its label and, in each round, adopts the label with the most votes among its
neighbours. Ties go to the smallest label, so the result never depends on partitioning.

Vote counts are materialized. Only the *frontier*, the vertices whose label changed, emits vote deltas, and only the
affected vertices are recomputed. With synchronous updates many labels oscillate indefinitely, so odd and even rounds
keep separate state and a label counts as changed if it differs from two rounds earlier. This lets the frontier empty.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import cycle, islice, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.ballots import TALLY_KEY, Ballots, summed
from trailsift.operators.components import NotConvergedError, connected_components
from trailsift.scaling import lookup, materialize, materialize_alone
from trailsift.sources.buckets import BucketedLog

log = logging.getLogger(__name__)

ROUNDS = 5

# Labels travel one hop per round, so a chain can take as many rounds as its length. Fail if not converged by this limit.
MAX_ROUNDS = 1000


class PropagationState:
    """Vertex labels and their vote counts, each stored as an initial snapshot plus a change log."""

    def __init__(self, ballots: Ballots) -> None:
        spark = ballots.edges.sparkSession
        self._ballots = ballots
        self._moves = BucketedLog(spark, ["id"], ballots.max_buckets, merge=_latest)
        self._tally = BucketedLog(spark, TALLY_KEY, ballots.max_buckets, merge=summed)
        self._n_updates = 0
        self.frontier: DataFrame | None = None

    def labels(self, vertices: DataFrame | None = None) -> DataFrame:
        """Return the current ``label`` of each ``id``, optionally restricted to ``vertices``."""
        return self._moves.read_merged(vertices).select("id", "label")

    def labels_with(self, new_labels: DataFrame) -> DataFrame:
        """Return the labels that ``update(new_labels)`` would produce, without writing any changes."""
        joined = self.labels().join(new_labels.toDF("id", "winner"), "id", "left")
        return joined.select("id", F.coalesce("winner", "label").alias("label"))

    def moves_to(self, labels: DataFrame) -> DataFrame:
        """Return the rows of ``labels`` that differ from the vertex's current label, which is added as ``before``."""
        # Join first so that the change log is merged for these vertices only.
        joined = labels.join(
            self._moves.read().select("id", F.col("label").alias("before"), "version"),
            "id",
        )
        joined = _latest(joined) if self._n_updates > 1 else joined
        return joined.drop("version").filter(F.col("label") != F.col("before"))

    def update(self, labels: DataFrame) -> None:
        """Upsert ``labels``. The vertices whose label changes become the new ``frontier``."""
        changes = labels.withColumn(
            "before", F.lit(None).cast(labels.schema["label"].dataType)
        )
        if self._n_updates:
            changes = self.moves_to(labels)
        self._n_updates += 1
        self.frontier = self._moves.append(
            changes.withColumn("version", F.lit(self._n_updates))
        )

    def elect(
        self, target_state: PropagationState | None, keep_on_tie: bool = False
    ) -> DataFrame:
        """Apply the frontier's vote deltas and return the winning labels that may differ from ``target_state``.

        Call once after each update. The first call computes all vertices and does not need ``target_state``.
        On later calls, ``keep_on_tie`` breaks ties in favour of a vertex's current label.
        """
        ballots = self._ballots
        changed_ids = self._tally.append(
            ballots.shifted_votes(self.frontier), merged=True
        ).select("id")
        vote_counts = self._tally.read()
        link_votes = ballots.link_votes(vote_counts)
        if self._n_updates == 1:
            return ballots.winners(vote_counts, link_votes)
        affected_ids = (
            changed_ids.union(self.frontier.select("id"))
            if keep_on_tie
            else changed_ids
        ).distinct()
        if ballots.crowds:
            members = ballots.unsettled_members(
                affected_ids, link_votes, target_state.labels(ballots.seats)
            )
            affected_ids = materialize(affected_ids.union(members).distinct())
        affected_votes = vote_counts.join(
            ballots.in_every_part(affected_ids), list(TALLY_KEY), "left_semi"
        )
        if keep_on_tie:
            self_votes = self.labels(affected_ids).withColumn("votes", F.lit(0.5))
            affected_votes = affected_votes.unionByName(ballots.tally_rows(self_votes))
        return ballots.winners(summed(affected_votes), link_votes, affected_ids)


def _latest(moves: DataFrame) -> DataFrame:
    return moves.groupBy("id").agg(
        *(F.max_by(name, "version").alias(name) for name in moves.columns[1:])
    )


def iter_states(ballots: Ballots) -> Iterator[PropagationState]:
    """Yield the state after each round, indefinitely. Each yielded state is mutated two rounds later."""
    new_labels = ballots.first_winners()
    for state, next_state in pairwise(
        cycle([PropagationState(ballots), PropagationState(ballots)])
    ):
        state.update(new_labels)
        yield state
        new_labels = state.elect(next_state)


def iter_round_labels(ballots: Ballots) -> Iterator[DataFrame]:
    """Iterate over the materialized ``(id, label)`` rows after each round, indefinitely."""
    return map(PropagationState.labels, iter_states(ballots))


def labels_after(ballots: Ballots, n_rounds: int) -> DataFrame:
    """Return the materialized ``(id, label)`` rows after exactly ``n_rounds``, regardless of convergence."""
    if n_rounds < 1:
        raise ValueError(f"labels need at least one round, not {n_rounds}")

    def compute_final_labels() -> DataFrame:
        # No votes are updated after the final round, so it needs no frontier.
        *_, target_state, source_state = (
            None,
            None,
            *islice(iter_states(ballots), n_rounds - 1),
        )
        new_labels = (
            source_state.elect(target_state)
            if source_state
            else ballots.first_winners()
        )
        return target_state.labels_with(new_labels) if target_state else new_labels

    return materialize_alone(ballots.edges.sparkSession, compute_final_labels)


def propagate_until_stable(ballots: Ballots, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Return materialized labels such that no vertex has more votes for another label than for its own.

    Synchronous updates with symmetric votes always reach a cycle of period at most two (Poljak and Sůra,
    1983). Propagation runs until then, and fails if that exceeds ``max_rounds``. After that, a vertex that would
    change its label merges the two labels instead. Communities then only grow, so vertices that swapped labels stay
    together, and each merge reduces the number of labels, which guarantees termination.
    """

    def run_to_convergence() -> DataFrame:
        state, new_labels = _run_until_periodic(ballots, max_rounds)
        while not (
            transitions := materialize(_label_transitions(state, new_labels))
        ).isEmpty():
            label_map = connected_components(transitions).toDF("label", "merged")
            state.update(
                lookup(state.labels(), label_map, "label").select(
                    "id", F.col("merged").alias("label")
                )
            )
            new_labels = state.elect(state, keep_on_tie=True)
        return state.labels()

    return materialize_alone(ballots.edges.sparkSession, run_to_convergence)


def _run_until_periodic(
    ballots: Ballots, max_rounds: int
) -> tuple[PropagationState, DataFrame]:
    """Run until the frontier is empty, then return the previous round's state and the labels computed from it."""
    for round_number, (previous_state, state) in enumerate(
        pairwise(islice(iter_states(ballots), max_rounds)), 2
    ):
        if state.frontier.isEmpty():
            log.info("labels swing between two states from round %d on", round_number)
            return previous_state, state.labels()
    raise NotConvergedError(f"labels still spread after {max_rounds} rounds")


def _label_transitions(state: PropagationState, new_labels: DataFrame) -> DataFrame:
    """Return the distinct label changes as edges from the current label (``src``) to the new one (``dst``)."""
    return (
        state.moves_to(new_labels)
        .select("before", "label")
        .toDF("src", "dst")
        .distinct()
    )
