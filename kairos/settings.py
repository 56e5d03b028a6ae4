"""Scheduling constants and the shared-folder setting."""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Prefix the booking title and description carry.
TITLE_PREFIX = "[Chess-Event] "

# Label values of the privacy policy, lowest first.
LABEL_ANY = "any"
LABEL_SECRET = "secret"


@dataclass(frozen=True)
class SlotGrid:
    """Candidate slots of one day.

    Starts run from ``first_minute`` after midnight every ``step_minutes``
    for ``count`` slots; each slot lasts ``length_minutes``.  The defaults
    give 29 half-hour starts from 09:00 to 23:00, the last ending at 23:30.
    At most 63 slots fit, because a day's busy slots are kept as the bits of
    one 64-bit integer.
    """

    first_minute: int = 9 * 60
    step_minutes: int = 30
    count: int = 29
    length_minutes: int = 30

    def __post_init__(self) -> None:
        if not 1 <= self.count <= 63:
            raise ValueError("a grid holds 1 to 63 slots")
        if self.step_minutes <= 0 or self.length_minutes <= 0:
            raise ValueError("step and length must be positive")

    @property
    def last_index(self) -> int:
        """Zero-based position of the last slot of the day."""
        return self.count - 1

    @property
    def full_mask(self) -> int:
        return (1 << self.count) - 1


DEFAULT_GRID = SlotGrid()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or the
    one set on the SparkContext).  Jobs keep restart state and cut lineage
    there, so it must be a folder every executor can reach.  Only a local
    session without one gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session may keep its state on local disk.
        folder = tempfile.mkdtemp(prefix="kairos-state-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir() or folder
    raise RuntimeError(
        "no checkpoint folder is set: configure spark.checkpoint.dir "
        "to a folder shared by the whole cluster"
    )
