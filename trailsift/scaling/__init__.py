"""The recipes that keep jobs distributed: lineage cuts, joins on hot keys and global row numbers."""

from trailsift.scaling.batches import rebatch
from trailsift.scaling.concurrency import meanwhile, run_together
from trailsift.scaling.lineage import (
    materialize,
    materialize_alone,
    release,
    scratch_path,
    scratch_scope,
)
from trailsift.scaling.ordering import (
    first_per_group,
    number_rows,
    rank_within,
    top_rows,
)
from trailsift.scaling.skew import (
    estimated_bytes,
    fits_broadcast,
    hot_key_test,
    lookup,
    oversized_key_test,
    part_counts,
    shuffle_width,
    spread,
    task_count,
    tiled_join,
)

__all__ = [
    "estimated_bytes",
    "first_per_group",
    "fits_broadcast",
    "hot_key_test",
    "lookup",
    "materialize",
    "materialize_alone",
    "meanwhile",
    "number_rows",
    "oversized_key_test",
    "part_counts",
    "rank_within",
    "rebatch",
    "release",
    "run_together",
    "scratch_path",
    "scratch_scope",
    "shuffle_width",
    "spread",
    "task_count",
    "tiled_join",
    "top_rows",
]
