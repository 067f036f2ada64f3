"""Vote routing and per-vertex label selection for label propagation.

Edges are bucketed by source and vote counts by vertex, so an iteration shuffles neither. High-degree vertices are
salted into parts in different buckets, and rows joined to such a vertex are replicated to each part.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.operators.crowds import Crowds
from trailsift.scaling import (
    first_per_group,
    lookup,
    materialize,
    part_counts,
    task_count,
    tiled_join,
)
from trailsift.sources.buckets import BucketedLog

TALLY_KEY = ("id", "part")


@dataclass(frozen=True)
class Ballots:
    """Voting graph where ``src`` sends ``votes`` for its label to ``id``, or ``first_votes`` in the first iteration.

    In ``crowds``, every pair of members of a hub (high-degree) link exchanges one vote without an explicit edge. The
    link must be a vertex that receives exactly one vote from each member and no others, so that its vote counts
    represent these implicit votes. ``seats`` is the membership table, bucketed by member ``id``. It has a row per
    member and hub link, with ``sway``, an upper bound on how far the member's edges can change a vote margin.
    """

    edges: DataFrame
    crowds: Crowds | None
    seats: DataFrame | None
    n_parts: Callable[[str], Column]
    max_buckets: int

    @classmethod
    def of(
        cls,
        edges: DataFrame,
        crowds: Crowds | None = None,
        degrees: DataFrame | None = None,
    ) -> Ballots:
        """Build the voting graph from distinct directed edges ``(src, dst, votes, first_votes)``.

        The optional ``degrees`` has ``vertex`` and ``n_edges`` rows that sum to each vertex's approximate degree. It
        avoids a scan of the edges to find the vertices that need salting.
        """
        endpoints = edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
        n_parts = (
            part_counts(endpoints, "vertex")
            if degrees is None
            else part_counts(degrees, "vertex", "n_edges")
        )
        max_buckets = task_count(edges if degrees is None else degrees)
        edges = edges.select("src", F.col("dst").alias("id"), "votes", "first_votes")
        if crowds:
            # Each hub link's counts include the member's own vote, so cancel those with a negative self-loop.
            self_votes = -F.col("n_crowded_links")
            edges = edges.union(
                crowds.entities.select("entity_id", "entity_id", self_votes, self_votes)
            )
        salted = edges.withColumn("part", F.pmod(F.hash("id"), n_parts("src")))
        bucketed = BucketedLog(edges.sparkSession, ["src", "part"], max_buckets).append(
            salted
        )
        return cls(
            bucketed,
            crowds,
            crowds and _store_vote_routes(bucketed, crowds, max_buckets),
            n_parts,
            max_buckets,
        )

    def in_every_part(self, df: DataFrame, vertex_col: str = "id") -> DataFrame:
        """Replicate each row for every ``part`` (salt value) of the vertex in ``vertex_col``."""
        return df.withColumn(
            "part", F.explode(F.sequence(F.lit(0), self.n_parts(vertex_col) - 1))
        )

    def tally_rows(self, votes: DataFrame) -> DataFrame:
        """Return ``id``, ``label`` and ``votes``, with each row assigned to a ``part`` of its vertex by label hash."""
        return votes.select(
            "id",
            F.pmod(F.hash("label"), self.n_parts("id")).alias("part"),
            "label",
            "votes",
        )

    def first_winners(self) -> DataFrame:
        """Return the ``winners`` of the first iteration, where every vertex starts with its own id as its label."""
        tally = self.tally_rows(
            self.edges.withColumns(
                {"label": F.col("src"), "votes": F.col("first_votes")}
            )
        )
        return self.winners(tally, self.link_votes(tally))

    def shifted_votes(self, updates: DataFrame) -> DataFrame:
        """Return the deltas that move the votes of each ``id`` from its old label ``before``, if any, to ``label``."""
        out_edges = self.edges.join(
            self.in_every_part(updates.withColumnRenamed("id", "src"), "src"),
            ["src", "part"],
        )
        retraction = F.struct(
            F.col("before").alias("label"), (-F.col("votes")).alias("votes")
        )
        deltas = out_edges.select(
            "id", F.inline(F.array(F.struct("label", "votes"), retraction))
        )
        return self.tally_rows(deltas.dropna(subset="label"))

    def link_votes(self, tally: DataFrame) -> DataFrame | None:
        """Return the materialized ``votes`` per hub ``link_id`` and ``label``, or None if ``crowds`` is not set."""
        if not self.crowds:
            return None
        links = self.in_every_part(
            self.crowds.members.select(F.col("link_id").alias("id")).distinct()
        )
        link_totals = summed(tally.join(links, list(TALLY_KEY), "left_semi"))
        return materialize(
            link_totals.select(F.col("id").alias("link_id"), "label", "votes")
        )

    def unsettled_members(
        self, changed: DataFrame, link_votes: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Return each member ``id`` whose label may change, for the hub links among the distinct vertices ``changed``.

        A member keeps its label if the label's margin over all its hub links exceeds the member's ``sway``.
        ``labels`` is bucketed like ``seats``, so members that have converged are skipped without a shuffle.
        """
        max_votes = F.max("votes").alias("most")
        margin = (2 * F.max("votes") - F.sum("votes")).alias("lead")
        top_two = first_per_group(
            link_votes, ["link_id"], [F.desc("votes"), "label"], 2
        ).groupBy("link_id")
        margins = top_two.agg(_best_label().alias("leader"), max_votes, margin)
        flags = changed.select(
            F.col("id").alias("link_id"), F.lit(True).alias("has_changed")
        )
        members = lookup(
            self.seats, materialize(margins.join(flags, "link_id", "left")), "link_id"
        ).join(labels, "id")
        min_margin = F.when(F.col("label") == F.col("leader"), F.col("lead")).otherwise(
            -F.col("most")
        )
        may_change = F.bool_or("has_changed") & (F.sum(min_margin) <= F.max("sway"))
        return (
            members.groupBy("id")
            .agg(may_change.alias("is_open"))
            .filter("is_open")
            .select("id")
        )

    def winners(
        self,
        totals: DataFrame,
        link_votes: DataFrame | None,
        vertices: DataFrame | None = None,
    ) -> DataFrame:
        """Return the winning ``label`` for all vertices or a subset. ``totals`` holds their ``summed`` vote counts."""
        candidates = totals.drop("part")
        if crowds := self.crowds:
            members = crowds.entities.select(
                F.col("entity_id").alias("id"), "crowd", "main_link"
            )
            members = (
                members
                if vertices is None
                else members.join(vertices, "id", "left_semi")
            )
            edge_votes = totals.join(self.in_every_part(members), list(TALLY_KEY)).drop(
                "part"
            )
            # Hub link votes only increase a label's count, so keeping its row without them cannot change the winner.
            candidates = candidates.union(
                _tally_in_crowds(members, edge_votes, link_votes, crowds)
            )
        return candidates.groupBy("id").agg(_best_label().alias("label"))


def _best_label() -> Column:
    return F.min(F.struct(-F.col("votes"), "label"))["label"]


def _store_vote_routes(edges: DataFrame, crowds: Crowds, max_buckets: int) -> DataFrame:
    vote_bounds = edges.groupBy("id").agg(F.sum(F.abs("votes")).alias("sway"))
    memberships = crowds.members.withColumnRenamed("entity_id", "id").join(
        vote_bounds, "id"
    )
    return BucketedLog(edges.sparkSession, ["id"], max_buckets).append(memberships)


def summed(tally: DataFrame) -> DataFrame:
    """Sum votes per vertex and label, dropping rows whose total is zero."""
    return (
        tally.groupBy(*TALLY_KEY, "label")
        .agg(F.sum("votes").alias("votes"))
        .filter(F.col("votes") != 0)
    )


def _top_two_labels(tally: DataFrame, group_col: str) -> DataFrame:
    """Return the top two labels by votes in each group, as candidate rows with ``votes`` set to 0."""
    top_two = first_per_group(tally, [group_col], [F.desc("votes"), "label"], 2)
    return top_two.select(group_col, "label", F.lit(0).alias("votes"))


def _tally_in_crowds(
    members: DataFrame, edge_votes: DataFrame, link_votes: DataFrame, crowds: Crowds
) -> DataFrame:
    """Sum the explicit ``edge_votes`` and the hub link votes of ``members``, for every label that can win.

    A label with no edge votes can only win if it ranks first over the member's hub links, or second when the top label
    is the vertex's own and has its self-votes subtracted. Two extra candidates per vertex therefore make the result
    exact.
    """
    group_col = "main_link"
    top_labels = _top_two_labels(link_votes, "link_id").withColumnRenamed(
        "link_id", "main_link"
    )
    if crowds.side_links is not None:
        group_col = "crowd"
        top_labels = _top_labels_per_crowd(link_votes, top_labels, crowds)

    vote_rows = edge_votes.unionByName(
        lookup(members, top_labels, group_col, like=crowds.entities)
    )
    candidates = materialize(
        vote_rows.groupBy(*members.columns, "label").agg(F.sum("votes").alias("votes"))
    )
    totals = _add_votes(candidates, link_votes, "main_link")
    if crowds.side_links is not None:
        lookup_keys = materialize(
            tiled_join(
                candidates.select("crowd", "label").distinct(),
                crowds.side_links,
                "crowd",
            )
        )
        side_votes = (
            lookup(lookup_keys, link_votes, ["link_id", "label"])
            .groupBy("crowd", "label")
            .agg(F.sum("votes"))
        )
        totals = _add_votes(totals, materialize(side_votes), "crowd", like=candidates)
    return totals.select("id", "label", "votes")


def _add_votes(
    df: DataFrame, tally: DataFrame, join_key: str, like: DataFrame | None = None
) -> DataFrame:
    """Increment each row's ``votes`` by the matching count in ``tally``, a table of join key, label and votes."""
    joined = lookup(
        df,
        tally.toDF(join_key, "label", "more"),
        [join_key, "label"],
        "left",
        like=like,
    )
    return joined.withColumn(
        "votes", F.col("votes") + F.coalesce("more", F.lit(0))
    ).drop("more")


def _prune_candidate_labels(link_votes: DataFrame) -> DataFrame:
    """Filter ``link_votes`` to the two smallest labels in each set of labels with identical votes on every link.

    In the first iteration, where every member has a unique label, this leaves two labels per ``crowd``.
    """
    fingerprint = (
        F.bit_xor(F.xxhash64(F.lit(half), "link_id", "votes")).alias(half)
        for half in ("high", "low")
    )
    smallest = first_per_group(
        link_votes.groupBy("label").agg(*fingerprint), ["high", "low"], ["label"], 2
    )
    return materialize(
        lookup(link_votes, smallest.select("label"), "label", "left_semi")
    )


def _top_labels_per_crowd(
    link_votes: DataFrame, top_main_labels: DataFrame, crowds: Crowds
) -> DataFrame:
    """Return the top two labels by votes over all links of each ``crowd``. Only these rows are materialized.

    It is enough to consider the candidates on its side links and the top two on its main link: any other label has
    votes only on the main link, where it ranks below those two.
    """
    main_candidates = lookup(
        crowds.entities.select("crowd", "main_link").distinct(),
        top_main_labels,
        "main_link",
    )
    side_candidates = tiled_join(
        _prune_candidate_labels(link_votes), crowds.side_links, "link_id"
    ).drop("link_id")
    side_votes = (
        side_candidates.unionByName(main_candidates)
        .groupBy("crowd", "main_link", "label")
        .agg(F.sum("votes").alias("votes"))
    )
    return materialize(
        _top_two_labels(_add_votes(side_votes, link_votes, "main_link"), "crowd")
    )
