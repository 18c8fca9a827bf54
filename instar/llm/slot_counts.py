"""Table-wide hash frequencies, counted in a fixed number of slots so that they fit in each task's memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from instar.llm.arrays import Lists
from instar.llm.batches import make_batch_builder

_STRIPE_SLOTS = 4096
_ENTRY_DTYPE = np.dtype([("slot", "<u4"), ("count", "<u4")])
_STRIPE_SCHEMA = "stripe int, entries binary"


def count_slots(
    df: DataFrame,
    extract_hashes: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    num_slots: int,
) -> np.ndarray:
    """Count the hashes in each slot (hash modulo `num_slots`), saturating at 2**32 - 1.

    Each task pre-aggregates its partition. The partial counts are shuffled in stripes of consecutive slots, so
    frequent hashes cause no skew, and at most one entry per slot is collected to the driver.
    """
    build_batch = make_batch_builder(_STRIPE_SCHEMA)

    def encode_stripes(counts: np.ndarray) -> pa.RecordBatch:
        nonzero_slots = np.flatnonzero(counts)
        entries = np.rec.fromarrays(
            [nonzero_slots, np.minimum(counts[nonzero_slots], 2**32 - 1)], _ENTRY_DTYPE
        )
        stripes, sizes = np.unique(nonzero_slots // _STRIPE_SLOTS, return_counts=True)
        return build_batch(stripes, Lists(entries, sizes).to_binary())

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(num_slots, np.int64)
        for batch in batches:
            entries = Lists.of_bytes(batch["entries"]).values.view(_ENTRY_DTYPE)
            np.add.at(
                counts,
                entries["slot"].astype(np.intp),
                entries["count"].astype(np.int64),
            )
        return counts

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_slots, np.int64)
        for hashes in extract_hashes(batches):
            np.add.at(counts, (hashes % num_slots).astype(np.intp), 1)
        yield encode_stripes(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield encode_stripes(sum_counts(batches))

    merged = (
        df.mapInArrow(count_partition, _STRIPE_SCHEMA)
        .repartition("stripe")
        .mapInArrow(merge_counts, _STRIPE_SCHEMA)
    )
    return sum_counts(merged.toArrow().to_batches())
