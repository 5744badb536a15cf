"""Configurable limits on the workload of a single task or process.

These only control how work is partitioned, never which rows a job processes. Each can be overridden
through its Spark config key.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer Spark config with a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Row count at which a key is treated as skewed and split across several tasks.
HOT_KEY_ROWS = Limit("spark.threadlens.hotKeyRows", 50_000)
# Maximum measured size at which a lookup table is broadcast to avoid shuffling the other side.
BROADCAST_BYTES = Limit("spark.threadlens.broadcastBytes", 32 * 2**20)
# Number of comments whose parent links a task traverses in memory at a time.
SLICE_ROWS = Limit("spark.threadlens.sliceRows", 500_000)
# Number of author edges collected per batch of elections.
ELECTION_EDGES = Limit("spark.threadlens.electionEdges", 1_000_000)
# Rows per matrix block for clustering.
BLOCK_ROWS = Limit("spark.threadlens.blockRows", 16_384)
# Training rows per task. Each level of each tree runs a job, so tasks must amortize their overhead.
TRAINING_ROWS = Limit("spark.threadlens.trainingRows", 200_000)
# Boosted trees between residual checkpoints. Each job ships all trees since the last checkpoint.
# Large tables are more expensive to checkpoint, so they use up to five times this interval.
TREES_PER_CHECKPOINT = Limit("spark.threadlens.treesPerCheckpoint", 4)
# Seconds without a heartbeat before an application's work in a journalled job is reassigned.
LEASE_SECONDS = Limit("spark.threadlens.leaseSeconds", 60)
