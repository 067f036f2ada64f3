"""Partition training vectors into chunks ("stints"): the data one shard trains on between two averaging steps.

An epoch processes the chunks in rounds, one chunk per shard. Some shards stay idle if there are too few vectors to fill
a round. Each chunk ends by sending a full copy of the network, so beyond a few rounds, additional vectors increase the
chunk size rather than the chunk count (Stich, "Local SGD converges fast and communicates little", 2019). A vector's
chunk and its position in it depend only on its key and a seed, never on the cluster. Each chunk is a file on shared
storage, so a round reads only its own chunks and no data is lost when an executor fails.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift import storage
from trailsift.operators.averaging import mean_of_results
from trailsift.operators.network import HIDDEN_WIDTHS, autoencoder_widths, network_size
from trailsift.operators.reconstruction import cell_values
from trailsift.scaling.lineage import get_checkpoint_dir

# Approximate limits on the vectors and stored cells per chunk, since a task holds one whole chunk in memory.
MAX_CHUNK_ROWS = 1 << 18
MAX_CHUNK_CELLS = 1 << 23

# An epoch exceeds EPOCH_ROUNDS only when its chunks have reached their size limit. It uses fewer rounds (at least one)
# if it would otherwise send more than EPOCH_PARAMETERS network parameters in total.
EPOCH_ROUNDS = 3
EPOCH_PARAMETERS = 32_000_000

# Chunks with at least this many vectors justify a dedicated task. This does not affect the trained network.
LONG_STINT_ROWS = 1 << 14

_CHUNK_SCHEMA = "shard int, vectors binary"


@dataclass(frozen=True)
class ShardingConfig:
    """The number of shards that train in parallel, and the approximate mini-batches each runs between averaging steps.

    Both affect the trained network. If ``local_steps`` would result in more than a few rounds per epoch, the shards run
    more steps per round. Increase ``n_shards`` to match the available cores.
    """

    n_shards: int = 64
    local_steps: int = 12

    def __post_init__(self) -> None:
        if min(self.n_shards, self.local_steps) < 1:
            raise ValueError(f"{self} needs at least one shard and one step")

    @classmethod
    def parse(cls, text: str) -> ShardingConfig:
        """Parse ``shards`` or ``shards,steps``, such as ``2000,256``."""
        return cls(*map(int, text.split(",")))

    def count_stints(
        self, n_vectors: int, n_cells: int, batch_size: int, n_parameters: int = 1
    ) -> int:
        """Return the number of chunks per epoch, given the vector count, stored cell count and network size."""
        n_by_steps = math.ceil(n_vectors / (batch_size * self.local_steps))
        n_by_size = max(n_vectors / MAX_CHUNK_ROWS, n_cells / MAX_CHUNK_CELLS)
        n_rounds = min(EPOCH_ROUNDS, EPOCH_PARAMETERS // (self.n_shards * n_parameters))
        return min(
            n_by_steps,
            self.n_shards * max(n_rounds, math.ceil(n_by_size / self.n_shards)),
        )


DEFAULT_SHARDING = ShardingConfig()


@dataclass(frozen=True)
class ShardedDataset:
    """``n_vectors`` vectors of ``width`` cells, stored as chunks in one folder for each of an epoch's ``rounds``."""

    spark: SparkSession
    rounds: tuple[str, ...]
    width: int
    n_vectors: int
    n_busy: int

    def average(
        self,
        round_no: int,
        shard_fn: Callable[[int, pa.Array, np.ndarray], np.ndarray],
        shared: np.ndarray,
    ) -> tuple[int, np.ndarray]:
        """Return a round's vector count and the mean of ``shard_fn(shard, features, shared)``, weighted by chunk size.

        Each result is expected to be about the size of ``shared``.
        """

        def process_chunks(
            batches: Iterator[pa.RecordBatch], shared: np.ndarray
        ) -> Iterator[tuple]:
            for batch in batches:
                for shard, chunk in zip(
                    batch["shard"].to_pylist(), batch["vectors"], strict=True
                ):
                    features = pa.ipc.open_stream(chunk.as_buffer()).read_next_batch()[
                        "features"
                    ]
                    yield shard, len(features), len(features) * shard_fn(
                        shard, features, shared
                    )

        return mean_of_results(
            self._stints(round_no), self.n_busy * shared.size, process_chunks, shared
        )

    def _stints(self, round_no: int) -> DataFrame:
        folder = self.rounds[round_no]
        reader = self.spark.read.schema(_CHUNK_SCHEMA)
        if self.n_vectors < LONG_STINT_ROWS * self.n_busy * len(self.rounds):
            return reader.parquet(folder)
        # Spark packs many files into about one task per core, and one extra task would nearly double a round's runtime.
        # A scan with no more files than cores keeps each file in its own task.
        files = [f"{folder}/{name}" for name in storage.list_names(self.spark, folder)]
        n_scans = math.ceil(len(files) / self.spark.sparkContext.defaultParallelism)
        return reduce(
            DataFrame.union,
            (reader.parquet(*files[scan::n_scans]) for scan in range(n_scans)),
        )


@contextmanager
def sharded(
    vectors: DataFrame,
    width: int,
    batch_size: int,
    sharding: ShardingConfig = DEFAULT_SHARDING,
    key: str = "vector_id",
    seed: int = 0,
    hidden: Sequence[int] = HIDDEN_WIDTHS,
) -> Iterator[ShardedDataset]:
    """Randomly partition valid vectors with a unique ``key`` into chunks, which are stored until the context exits.

    ``width`` and the ``hidden`` layers determine the network size. Larger networks use fewer averaging rounds.
    """
    spark = vectors.sparkSession
    if batch_size * sharding.local_steps > MAX_CHUNK_ROWS:
        raise ValueError(
            f"{sharding.local_steps} batches of {batch_size} are over {MAX_CHUNK_ROWS} vectors to a stint"
        )
    n_vectors, n_cells = vectors.agg(
        F.count("*"), F.sum(F.size(cell_values(vectors)))
    ).first()
    if n_vectors == 0:
        raise ValueError("there is no usable training vector")
    n_chunks = sharding.count_stints(
        n_vectors, n_cells, batch_size, network_size(autoencoder_widths(width, hidden))
    )
    n_rounds = math.ceil(n_chunks / sharding.n_shards)

    def serialize(chunk: pa.Table) -> pa.Table:
        features = chunk.sort_by("key").select(["features"]).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, features.schema) as stream:
            stream.write_table(features)
        shard, round_no = (
            np.int32([index]) for index in divmod(chunk["stint"][0].as_py(), n_rounds)
        )
        return pa.table(
            {
                "shard": shard,
                "vectors": [sink.getvalue().to_pybytes()],
                "round": round_no,
            }
        )

    chunk_id = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(n_chunks))
    chunks = vectors.select(
        chunk_id.alias("stint"), F.col(key).alias("key"), "features"
    ).groupBy("stint")
    with storage.TemporaryFolder(spark, get_checkpoint_dir(spark)) as folder:
        path = f"{folder.path}/stints"
        writer = chunks.applyInArrow(
            serialize, f"{_CHUNK_SCHEMA}, round int"
        ).write.option("maxRecordsPerFile", 1)
        writer.partitionBy("round").parquet(path)
        round_paths = tuple(
            f"{path}/{name}" for name in storage.list_names(spark, path)
        )
        yield ShardedDataset(
            spark, round_paths, width, n_vectors, math.ceil(n_chunks / n_rounds)
        )
