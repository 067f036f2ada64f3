from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows, create_df, create_links_df
from trailsift.operators import (
    cooccurrence,
    growth,
    links,
    neighbour_sets,
    resolution,
    similarity,
    sketches,
)
from trailsift.scaling import lineage

BASELINE = "A:l1 A:l1 B:l1 A:l2 B:l2 B:l3 C:l3 D:l4"
DETECTION = "A:l5 B:l5 C:l5 A:l6 D:l6 E:l6 A:l1 C:l1"


def create_hot_link_df(spark, n_entities):
    """Create entities with one shared hot link and one unique link each, making pair enumeration infeasible."""
    entity = F.format_string("e%06d", "id")
    return spark.range(n_entities).select(
        entity.alias("entity_id"),
        F.explode(F.array(F.lit("popular"), entity)).alias("link_id"),
    )


def test_empty_identifiers_are_dropped_by_default(spark):
    log_df = create_df(
        spark,
        "org int, ip string, browser string",
        (10, "", "b"),
        (9, "i", None),
        (None, "i", "b"),
    )
    link_types = {"IP": "ip", "browserId": "browser"}
    assert_rows(links.entity_links(log_df, "org", "ip"), [("9", "i")])
    assert_rows(
        links.entity_links(log_df, "org", "ip", keep_empty=True),
        [("9", "i"), ("10", "")],
    )
    assert_rows(
        links.typed_links(log_df, "org", link_types),
        [("9", "IP", "i"), ("10", "browserId", "b")],
    )


def test_tiling_emits_each_hot_link_pair_once(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TILE_ENTITIES", 4)
    entities = [str(n) for n in range(30)]
    pairs_df = cooccurrence.shared_link_pairs(
        create_links_df(spark, [(entity, "l") for entity in entities * 2])
    )
    assert_rows(pairs_df, [("l", *pair) for pair in combinations(sorted(entities), 2)])
    assert pairs_df.select(F.spark_partition_id()).distinct().count() == 8


def test_entity_similarity_respects_min_shared(spark):
    assert_rows(
        cooccurrence.entity_similarity(create_links_df(spark, BASELINE), min_shared=2),
        [("A", "B", 2, 2, 3)],
    )


@pytest.mark.parametrize(
    ("seed", "block_bits"), [(1, neighbour_sets.BLOCK_BITS), (2, 11)]
)
def test_degrees_on_skewed_links_match_brute_force(
    spark, small_crowds, monkeypatch, seed, block_bits
):
    monkeypatch.setattr(neighbour_sets, "BLOCK_BITS", block_bits)
    pairs = brute_force.generate_skewed_links(seed)
    out_degree, in_degree = (
        Counter(endpoints) for endpoints in zip(*brute_force.count_shared_links(pairs))
    )
    expected = [
        (entity, in_degree[entity], out_degree[entity])
        for entity in brute_force.links_by_entity(pairs)
    ]
    assert_rows(
        cooccurrence.cooccurrence_degrees(create_links_df(spark, pairs)).drop(
            "degree", "is_hub"
        ),
        expected,
    )


@pytest.mark.parametrize("threshold", [0, 10])
def test_find_hubs_returns_entities_with_in_degree_above_threshold(
    spark, as_if_huge, threshold
):
    pairs = brute_force.generate_skewed_links(3)
    in_degree = Counter(
        larger_id for _, larger_id in brute_force.count_shared_links(pairs)
    )
    hubs_df = cooccurrence.find_hubs(
        links.shared_memberships(create_links_df(spark, pairs)), threshold
    )
    assert_rows(
        hubs_df,
        [(entity,) for entity, degree in in_degree.items() if degree > threshold],
    )


@pytest.mark.parametrize(
    ("seed", "min_shared"), [(4, 1), (4, 2), (5, 2), (6, 2), (4, 3)]
)
def test_resolution_merges_entities_meeting_min_shared(spark, seed, min_shared):
    pairs = brute_force.generate_skewed_links(seed, n_entities=60, n_links=120)
    edges = [
        pair
        for pair, n in brute_force.count_shared_links(pairs).items()
        if n >= min_shared
    ]
    assert edges
    mapping_df = resolution.resolve_by_shared_links(
        create_links_df(spark, pairs), min_shared
    )
    assert_rows(mapping_df, brute_force.components(edges).items())


@pytest.mark.parametrize("threshold", [0.2, 0.5, 1.0])
def test_similar_entities_match_brute_force_jaccard(spark, threshold):
    pairs = brute_force.generate_skewed_links(7, n_entities=70, n_links=25)
    pairs |= {
        (entity, link)
        for entity in ("t1", "t2")
        for link in ("l0", "l1", f"own-{entity}")
    }
    link_sets = brute_force.links_by_entity(pairs)
    scored = [
        (a, b, n, n / len(link_sets[a] | link_sets[b]))
        for (a, b), n in brute_force.count_shared_links(pairs).items()
    ]
    expected = [row for row in scored if row[-1] >= threshold]
    assert expected
    assert_rows(
        similarity.similar_entities(create_links_df(spark, pairs), threshold), expected
    )


def test_hot_link_is_not_expanded_into_pairs(spark):
    n = 60_000
    links_df = create_hot_link_df(spark, n)
    assert_rows(
        resolution.resolve_entities(links_df).groupBy("canonical_id").count(),
        [("e000000", n)],
    )
    degrees_df = cooccurrence.cooccurrence_degrees(links_df).agg(
        F.sum("in_degree"), F.min("degree"), F.count_if("is_hub")
    )
    assert_rows(degrees_df, [(n * (n - 1) // 2, n - 1, n - 11)])
    assert_rows(
        resolution.resolve_without_hubs(links_df).groupBy("group_size").count(),
        [(11, 11), (1, n - 11)],
    )
    assert resolution.resolve_by_shared_links(links_df).isEmpty()
    assert similarity.similar_entities(links_df).isEmpty()


def test_entities_with_identical_links_are_matched_without_materializing_pairs(spark):
    identical_df = create_links_df(
        spark, [(f"twin{n}", "popular") for n in range(2000)]
    )
    paired_df = create_links_df(
        spark,
        [
            (f"c{n}", link)
            for n in range(1000)
            for link in ("popular", f"couple{n // 2}")
        ],
    )
    similar_df = similarity.similar_entities(identical_df.union(paired_df))
    assert similar_df.count() == 2000 * 1999 // 2 + 2000 * 1000 + 500
    assert spark.read.parquet(*similar_df.inputFiles()).count() < 10_000


def test_canonicalize_is_idempotent(spark):
    mapping_df = resolution.resolve_entities(create_links_df(spark, BASELINE))
    first_pass_df = resolution.canonicalize(
        create_links_df(spark, "C:x D:x"), mapping_df
    )
    assert_rows(first_pass_df, [("C", "x", "A", True), ("D", "x", "D", False)])
    second_pass_df = resolution.canonicalize(
        first_pass_df.select(F.col("canonical_id").alias("entity_id")), mapping_df
    )
    assert_rows(second_pass_df.drop("is_mapped"), [("A", "A"), ("D", "D")])


def test_resolution_suppresses_alerts_for_related_entities(spark):
    periods = create_links_df(spark, BASELINE), create_links_df(spark, DETECTION)
    assert_rows(growth.degree_growth(*periods), [("l5", 0, 3), ("l6", 0, 3)])
    assert_rows(growth.resolved_degree_growth(*periods), [("l6", 0, 3)])


def test_detection_only_comparison_measures_net_growth(spark):
    periods = create_links_df(spark, "A:l B:l"), create_links_df(spark, "C:l D:l E:l")
    assert_rows(growth.degree_growth(*periods), [("l", 2, 5)])
    assert_rows(growth.degree_growth(*periods, threshold=4), [])
    assert_rows(growth.degree_growth(*periods, threshold=2, compare="detection"), [])
    assert_rows(
        growth.degree_growth(*periods, threshold=1, compare="detection"), [("l", 2, 3)]
    )
    with pytest.raises(ValueError, match="at least 1"):
        growth.degree_growth(*periods, threshold=0)


def test_hot_link_sketches_stay_small_and_merge_across_days(spark):
    links_df = spark.range(90_000).select(
        F.lit("l").alias("link_id"),
        (F.col("id") % 50_000).cast("string").alias("entity_id"),
        F.floor(F.col("id") / 30_000).alias("log_day"),
    )
    daily_df = sketches.daily_entity_sketches(links_df)
    assert daily_df.agg(F.max(F.length("sketch"))).first()[0] < 9000
    (estimate,) = sketches.estimate_fanout(
        daily_df, {"first": F.col("log_day") == 0, "all": F.lit(True)}
    ).collect()
    assert estimate[1:] == (
        3,
        pytest.approx(30_000, rel=0.05),
        pytest.approx(50_000, rel=0.05),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter_df = sketches.build_pair_bloom_filter(
        create_hot_link_df(spark, 20_000)
    )
    assert bloom_filter_df.count() < 40_000 / 15
    (alert,) = sketches.screen_growth(
        create_hot_link_df(spark, 70_000), bloom_filter_df
    ).collect()
    assert alert.detection_degree == 70_000
    assert 49_950 <= alert.new_entities <= 50_000
    assert sketches.screen_growth(
        create_hot_link_df(spark, 20_000), bloom_filter_df, threshold=1
    ).isEmpty()


def create_grid_links_df(spark, size):
    """Create a square grid of entities, each with one link for its row and one for its column."""
    cells = [
        (f"{row:02d}/{column:02d}", f"r{row}", f"c{column}")
        for row in range(size)
        for column in range(size)
    ]
    return create_links_df(
        spark, [(entity, link) for entity, *link_ids in cells for link in link_ids]
    )


def test_degrees_with_two_hot_links_per_entity_do_not_materialize_pairs(
    spark, small_crowds, monkeypatch
):
    stored_dfs = []
    original_materialize = cooccurrence.materialize
    monkeypatch.setattr(
        cooccurrence,
        "materialize",
        lambda df: stored_dfs.append(original_materialize(df)) or stored_dfs[-1],
    )
    degrees_df = cooccurrence.cooccurrence_degrees(
        create_grid_links_df(spark, 30)
    ).select("entity_id", "in_degree", "degree")
    assert_rows(
        degrees_df,
        [
            (f"{row:02d}/{column:02d}", row + column, 58)
            for row in range(30)
            for column in range(30)
        ],
    )
    assert (
        max(df.count() for df in stored_dfs) <= create_grid_links_df(spark, 30).count()
    )


def test_degrees_with_four_hot_links_per_entity_are_exact_without_materializing_pairs(
    spark, monkeypatch
):
    # An entity's links are the four base-5 digits of its ID modulo 625, so it shares a link with most other entities.
    n_entities = 40_000
    stored_dfs = []
    original_store = lineage._store
    monkeypatch.setattr(
        lineage,
        "_store",
        lambda *args: stored_dfs.append(original_store(*args)) or stored_dfs[-1],
    )
    link_ids = F.array(
        *(
            F.expr(f"concat('{position}/', id div {5**position} % 5)")
            for position in range(4)
        )
    )
    links_df = spark.range(n_entities).select(
        F.format_string("%05d", "id"), F.explode(link_ids)
    )
    degrees_df = cooccurrence.cooccurrence_degrees(
        links_df.toDF("entity_id", "link_id")
    )

    digits = np.arange(n_entities)[:, None] // 5 ** np.arange(4) % 5
    expected = []
    for residue in range(625):
        cum_counts = (digits == digits[residue]).any(axis=1).cumsum().tolist()
        expected += [
            (f"{n:05d}", cum_counts[n] - 1, cum_counts[-1] - cum_counts[n])
            for n in range(residue, n_entities, 625)
        ]
    assert sorted(map(tuple, degrees_df.drop("degree", "is_hub").collect())) == sorted(
        expected
    )
    assert max(df.count() for df in stored_dfs) <= links_df.count()


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_blocking_on_hot_link_pairs_finds_all_similar_entities(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "POPULAR_DEGREE", 5)
    monkeypatch.setattr(similarity, "PAIRED_LINKS", 3)
    pairs = brute_force.generate_skewed_links(11, 120, 25, 450)
    link_sets = brute_force.links_by_entity(pairs)
    scored = [
        (a, b, n, n / len(link_sets[a] | link_sets[b]))
        for (a, b), n in brute_force.count_shared_links(pairs).items()
    ]
    similar_df = similarity.similar_entities(create_links_df(spark, pairs), threshold)
    assert_rows(similar_df, [pair for pair in scored if pair[-1] >= threshold])


def test_sharing_one_of_two_hot_links_generates_no_candidates(spark, monkeypatch):
    captured = []
    original_candidates = similarity._candidates
    monkeypatch.setattr(
        similarity,
        "_candidates",
        lambda *args: captured.append(original_candidates(*args)) or captured[-1],
    )
    assert_rows(similarity.similar_entities(create_grid_links_df(spark, 30)), [])
    assert captured[0].count() == 0
