import math
import random

from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows, create_df
from trailsift.jobs.entity_groups import (
    GROUPS,
    MEMBERS,
    REDIRECTS,
    current_entity_map,
    union_entities,
)
from trailsift.sources.state import JobState

EDGE_SCHEMA = "src string, dst string"


def apply(state: JobState, edges) -> dict:
    changes = union_entities(state, create_df(state.spark, EDGE_SCHEMA, *edges))
    state.commit(str(len(state.steps)), changes)
    return changes


def test_merging_smaller_id_into_large_group_writes_few_rows(spark, tmp_path):
    state = JobState(spark, str(tmp_path))
    large_group_edges = [("m0", f"m{n}") for n in range(1, 5000)]
    apply(state, [*large_group_edges, ("b", "c"), ("z", "z")])
    changes = apply(state, [("a", "m77"), ("c", "m78"), ("m1", "m2")])
    assert [changes[table].count() for table in (MEMBERS, REDIRECTS, GROUPS)] == [
        1,
        1,
        1,
    ]
    assert_rows(changes[GROUPS].select("canonical_id", "size"), [("a", 5003)])
    assert_rows(
        current_entity_map(state).groupBy("canonical_id").count(),
        [("a", 5003), ("z", 1)],
    )


def test_repeated_equal_size_merges_keep_redirect_depth_logarithmic(
    spark, tmp_path, as_if_huge
):
    state, edges = JobState(spark, str(tmp_path)), []
    rng = random.Random(0)
    names = [str(n) for n in range(48)]
    rng.shuffle(names)
    for size in (1, 2, 4, 8):
        groups = [names[start : start + size] for start in range(0, len(names), size)]
        new_edges = [
            (rng.choice(left), rng.choice(right))
            for left, right in zip(groups[::2], groups[1::2])
        ]
        apply(state, new_edges)
        edges += new_edges
    assert_rows(current_entity_map(state), brute_force.components(edges).items())
    assert state.read(GROUPS).agg(F.max("size")).first()[0] == 16

    redirects = dict(state.read(REDIRECTS).collect())

    def count_redirects(group):
        return 1 + count_redirects(redirects[group]) if group in redirects else 0

    assert 2 <= max(map(count_redirects, redirects)) <= math.log2(16)
