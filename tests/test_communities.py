from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_rows,
    create_df,
    create_links_df,
    sum_plan_metric,
    crash_on_nth_call,
)
from trailsift.operators import communities, crowds, efficacy, periods, propagation
from trailsift.operators.components import NotConvergedError
from trailsift.operators.links import typed_links
from trailsift.scaling import skew
from trailsift.sources import buckets

SIGN_IN_SCHEMA = "org_id string, ip string, browser_id string"
TYPED_LINK_SCHEMA = "entity_id string, link_kind string, link_id string"


@pytest.fixture(scope="module")
def two_families(spark):
    rows = [
        *((org, "i1", "b1") for org in "ABC"),
        *((org, "i2", "b2") for org in "DEF"),
        ("G", "i3", "b3"),
    ]
    return communities.entity_communities(
        typed_links(create_df(spark, SIGN_IN_SCHEMA, *rows))
    )


def test_connected_orgs_share_label_and_isolated_org_gets_link_label(two_families):
    expected = [
        *((org, "A", "Org") for org in "ABC"),
        *((org, "D", "Org") for org in "DEF"),
        ("G", "b3", "browserId"),
    ]
    assert_rows(two_families, expected)
    assert_rows(
        efficacy.top_communities(two_families, k=2),
        [("A", "Org", 3, 1), ("D", "Org", 3, 2)],
    )


def test_alert_can_improve_without_being_suppressed(spark, two_families):
    comparison = efficacy.compare_fanout(
        create_links_df(spark, "A:x B:x A:y B:y D:y A:z G:z C:w Z:w A:x"), two_families
    )
    assert_rows(comparison, [("x", 2, 1), ("y", 3, 2), ("z", 2, 2), ("w", 1, 1)])
    assert_rows(efficacy.efficacy_summary(comparison), [(3, 2, 2)])
    ranked = efficacy.rank_alerts(
        efficacy.shared_link_alerts(comparison), "n_entities", k=2
    )
    assert_rows(ranked, [("y", 3, 2, 1), ("x", 2, 1, 2)])


def test_unknown_orgs_are_dropped_or_kept_as_singletons(spark, two_families):
    activity = create_links_df(spark, "C:w Z:w Z:w")
    known = ("C", "w", "A", "Org", True)
    unknown = ("Z", "w", "Z", "Org", False)
    assert_rows(efficacy.label_activity(activity, two_families), [known])
    assert_rows(
        efficacy.label_activity(activity, two_families, keep_unknown=True),
        [known, unknown],
    )


def test_two_orgs_sharing_a_browser_swap_labels_unless_run_to_convergence(spark):
    links = typed_links(
        create_df(
            spark,
            SIGN_IN_SCHEMA,
            ("A", "i1", "b1"),
            ("B", "i2", "b1"),
            ("C", "i3", "b3"),
        )
    )
    assert_rows(
        communities.entity_communities(links).drop("label_kind"),
        [("A", "B"), ("B", "A"), ("C", "b3")],
    )
    assert_rows(
        communities.settled_communities(links).drop("label_kind"),
        [("A", "A"), ("B", "A"), ("C", "C")],
    )


@pytest.mark.parametrize(("seed", "n_rounds"), [(1, 1), (2, 2), (3, 5)])
def test_votes_over_high_degree_links_match_explicit_edges(
    spark, small_crowds, seed, n_rounds
):
    rows = [
        (f"{org}/{part}", kind, f"{link}/{part}")
        for part in range(4)
        for offset, kind in enumerate(("IP", "browserId"))
        for org, link in brute_force.generate_skewed_links(
            seed * 100 + part * 10 + offset, 25, 30, 35
        )
    ]
    labels = brute_force.label_history(
        brute_force.compute_neighbour_votes(rows), n_rounds
    )[-1]
    expected = [
        (name, *label) for (name, kind), label in labels.items() if kind == "Org"
    ]
    assert_rows(
        communities.entity_communities(
            create_df(spark, TYPED_LINK_SCHEMA, *rows), n_rounds
        ),
        expected,
    )


@pytest.mark.parametrize(
    "crowded_degree", [3, 12], ids=["overlapping crowded links", "one crowded link"]
)
def test_communities_match_reference_without_broadcast(
    spark, monkeypatch, as_if_huge, crowded_degree
):
    monkeypatch.setattr(crowds, "CROWDED_DEGREE", crowded_degree)
    rows = [
        (org, "IP", link)
        for org, link in brute_force.generate_skewed_links(9, 25, 30, 35)
    ]
    rows += [(f"e{n}", "IP", "proxy") for n in range(5, 30)]
    labels = brute_force.label_history(brute_force.compute_neighbour_votes(rows), 2)[-1]
    expected = [
        (name, *label) for (name, kind), label in labels.items() if kind == "Org"
    ]
    assert_rows(
        communities.entity_communities(create_df(spark, TYPED_LINK_SCHEMA, *rows), 2),
        expected,
    )


def test_high_degree_link_converges_to_same_labels_as_explicit_edges(
    spark, monkeypatch
):
    links = typed_links(
        create_df(
            spark,
            SIGN_IN_SCHEMA,
            *((org, "proxy", f"b{org}") for org in "ABCDE"),
            ("F", "i", "bA"),
        )
    )
    expected = communities.settled_communities(links).collect()
    monkeypatch.setattr(crowds, "CROWDED_DEGREE", 3)
    assert_rows(communities.settled_communities(links), expected)


def test_every_vertex_has_a_top_voted_label_after_convergence(spark):
    votes = defaultdict(Counter)
    for (a, b), n in brute_force.count_shared_links(
        brute_force.generate_skewed_links(8, 200, 400, 250)
    ).items():
        votes[a][b] = votes[b][a] = n
    edges = [(a, b, n, n) for a in votes for b, n in votes[a].items()]
    ballots = propagation.Ballots.of(
        create_df(
            spark, "src string, dst string, votes bigint, first_votes bigint", *edges
        )
    )
    with pytest.raises(NotConvergedError, match="after 3 rounds"):
        propagation.propagate_until_stable(ballots, max_rounds=3)
    labels = dict(propagation.propagate_until_stable(ballots).collect())
    for vertex, neighbours in votes.items():
        totals = brute_force.sum_votes_by_label(neighbours, labels)
        assert totals[labels[vertex]] == max(totals.values())


def test_ties_go_to_the_smallest_label_and_edges_are_sampled_once(
    spark, as_if_huge, monkeypatch
):
    edges = [
        (a, b, n, n)
        for *pair, n in [(1, 3, 1), (2, 3, 1), (4, 6, 1), (5, 6, 2)]
        for a, b in (pair, pair[::-1])
    ]
    ballots = propagation.Ballots.of(
        create_df(
            spark, "src bigint, dst bigint, votes bigint, first_votes bigint", *edges
        )
    )
    crash_on_nth_call(monkeypatch, skew, "_find_hot_keys", 2)
    assert_rows(
        propagation.labels_after(ballots, 5),
        [(1, 3), (2, 3), (3, 1), (4, 6), (5, 6), (6, 5)],
    )


def build_vote_graph(spark, pairs):
    votes = defaultdict(Counter)
    for a, b in pairs:
        votes[a][b] = votes[b][a] = 1
    edges = [(a, b, 1, 1) for a in votes for b in votes[a]]
    return votes, propagation.Ballots.of(
        create_df(spark, "src int, dst int, votes bigint, first_votes bigint", *edges)
    )


@pytest.mark.parametrize("n_rounds", [3, 4])
def test_last_round_does_not_store_frontier(spark, monkeypatch, n_rounds):
    votes, ballots = build_vote_graph(
        spark, [*((n, n + 1) for n in range(9)), (20, 21), (30, 31), (31, 32), (30, 32)]
    )
    crash_on_nth_call(monkeypatch, propagation.PropagationState, "update", n_rounds)
    assert_rows(
        propagation.labels_after(ballots, n_rounds),
        brute_force.label_history(votes, n_rounds)[-1].items(),
    )


def test_shuffle_volume_scales_with_frontier_size(spark, as_if_huge, monkeypatch):
    # Cliques converge immediately, isolated pairs oscillate forever, and chains take more rounds the longer they are.
    cliques = [(a, b) for a in range(1200) for b in range(a - a % 6, a)]
    isolated_pairs = [(a, a + 1) for a in range(2000, 2400, 2)]
    chains = [
        (a, a + 1)
        for length in range(3, 12)
        for a in range(3000 + 100 * length, 3000 + 101 * length)
    ]
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(buckets, "MAX_ADDITIONS", 2)
    votes, ballots = build_vote_graph(spark, cliques + isolated_pairs + chains)
    shuffle_counts = [0]
    frontier_sizes = []
    original_write = buckets.write_buckets

    def spy_write_buckets(df, folder, columns, n_buckets):
        shuffle_counts[-1] += sum_plan_metric(
            df.repartition(n_buckets, *columns), "Exchange", "shuffleRecordsWritten"
        )
        original_write(df, folder, columns, n_buckets)

    monkeypatch.setattr(buckets, "write_buckets", spy_write_buckets)
    for expected, state in zip(
        brute_force.label_history(votes, 9)[1:], propagation.iter_states(ballots)
    ):
        assert dict(state.labels().collect()) == expected
        frontier_sizes.append(state.frontier.count())
        shuffle_counts.append(0)
    assert frontier_sizes[1] == len(votes) and shuffle_counts[1] > len(cliques)
    assert frontier_sizes[3:] == sorted(set(frontier_sizes[3:]), reverse=True)
    assert all(
        0 < n_rows <= 12 * n_changed
        for n_changed, n_rows in zip(frontier_sizes[3:], shuffle_counts[4:-1])
    )


def test_converged_high_degree_link_recomputes_only_affected_members(
    spark, monkeypatch
):
    # Labels propagate along a high-weight chain to member 39. Member 38's incoming votes are split between 39 and the rest.
    members, link = range(40), 1000
    explicit_edges = [(n, link, 1) for n in members] + [
        (38, 39, 37),
        (39, 100, 90),
        *((n, n + 1, n) for n in range(100, 108)),
    ]
    edges = [(a, b, n, n) for *pair, n in explicit_edges for a, b in (pair, pair[::-1])]
    votes = defaultdict(
        Counter, {a: Counter(b for b in members if b != a) for a in members}
    )
    for a, b, n, _ in edges:
        votes[a][b] += n
    monkeypatch.setattr(crowds, "CROWDED_DEGREE", 10)
    members_df = create_df(
        spark,
        "entity_id int, link_id int, link_degree int",
        *((n, link, len(members)) for n in members),
    )
    edges = create_df(
        spark, "src int, dst int, votes bigint, first_votes bigint", *edges
    )
    recomputed_members = []
    original_unsettled_members = propagation.Ballots.unsettled_members

    def spy_unsettled_members(*args):
        result = original_unsettled_members(*args)
        recomputed_members.append({member for (member,) in result.collect()})
        return result

    monkeypatch.setattr(propagation.Ballots, "unsettled_members", spy_unsettled_members)
    rounds = propagation.iter_round_labels(
        propagation.Ballots.of(edges, crowds.find_crowds(members_df))
    )
    for expected, labels in zip(brute_force.label_history(votes, 6)[1:], rounds):
        assert dict(labels.collect()) == expected
    assert recomputed_members == [{38, 39}] * 3


def test_hot_vertex_edges_are_spread_across_buckets(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    votes, ballots = build_vote_graph(
        spark,
        [*((999, n) for n in range(600)), *((n, n + 1) for n in range(0, 600, 2))],
    )
    sizes = [
        size for _, size in ballots.edges.groupBy(F.input_file_name()).count().collect()
    ]
    assert max(sizes) < sum(sizes) / 4
    for expected, labels in zip(
        brute_force.label_history(votes, 5)[1:],
        islice(propagation.iter_round_labels(ballots), 5),
    ):
        assert dict(labels.collect()) == expected


@pytest.mark.parametrize(("duration", "n_baseline"), [(0, 1), (1, 3), (9, 4)])
def test_baseline_always_includes_seed_file(spark, duration, n_baseline):
    names = ["baseline.df", "a", "a", "z"]
    baseline, detection = periods.split_periods(
        create_df(spark, "file_name string", *zip(names)), duration
    )
    assert_rows(baseline, zip(names[:n_baseline]))
    assert_rows(detection, zip(names[n_baseline:]))


def test_splits_periods_by_date_column(spark):
    days = [(date(2025, 3, day),) for day in (2, 1, 3)]
    baseline, _ = periods.split_periods(
        create_df(spark, "day date", *days), duration=2, column="day"
    )
    assert_rows(baseline, days[:2])


def test_efficacy_by_duration_prunes_single_org_links(spark, monkeypatch):
    rows = [(org, f"i{org}", f"b{org}", "baseline.df") for org in "ABCD"]
    rows += [
        *((org, "office", None, "day2") for org in "ABC"),
        *((org, None, f"b{org}", "day3") for org in "ABCD"),
    ]
    rows += [
        (org, None, browser, "day3") for org, browser in ["Bx", "Cx", "Ay", "Dy", "Cz"]
    ]
    rows += [("D", None, "z", "day2")]
    captured = {}
    original_compare_fanout = efficacy.compare_fanout
    original_labels_after = communities.labels_after

    def spy_compare_fanout(links, *args, **kwargs):
        captured["browsers"] = {row.link_id for row in links.collect()}
        return original_compare_fanout(links, *args, **kwargs)

    def spy_labels_after(ballots, n_rounds):
        captured["n_vertices"] = ballots.edges.select("id").distinct().count()
        return original_labels_after(ballots, n_rounds)

    monkeypatch.setattr(efficacy, "compare_fanout", spy_compare_fanout)
    monkeypatch.setattr(communities, "labels_after", spy_labels_after)
    counts = efficacy.efficacy_by_duration(
        create_df(spark, f"{SIGN_IN_SCHEMA}, file_name string", *rows), (0, 1)
    )
    assert_rows(counts, [(0, 3, 3, 0), (1, 2, 1, 1)])
    # Each graph has four orgs plus one vertex per org for its unshared links. The second also has the office IP.
    assert captured == {"browsers": set("xyz"), "n_vertices": 8 + 9}


def test_update_merges_history_only_for_updated_vertices(spark, monkeypatch):
    merged_counts = []
    original_latest = propagation._latest
    monkeypatch.setattr(
        propagation,
        "_latest",
        lambda df: merged_counts.append(df.count()) or original_latest(df),
    )
    _, ballots = build_vote_graph(spark, [(n, n + 1) for n in range(99)])
    state = propagation.PropagationState(ballots)
    for labels in (
        [(n, n) for n in range(100)],
        [(n, 0) for n in range(50)],
        [(1, 0), (2, 2), (70, 5)],
    ):
        state.update(create_df(spark, "id int, label int", *labels))
    assert_rows(
        state.frontier.select("id", "before", "label"), [(2, 0, 2), (70, 70, 5)]
    )
    assert merged_counts == [5]
    assert_rows(
        state.labels(create_df(spark, "id int", (1,), (2,), (2,), (99,))),
        [(1, 0), (2, 2), (99, 99)],
    )
