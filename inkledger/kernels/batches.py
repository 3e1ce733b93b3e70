"""Arrow batch resizing, to limit how much of a partition a task holds in memory."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the input in batches of ``batch_size`` rows. The last batch may be smaller but is never empty."""
    buffer, remaining = [], batch_size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*buffer, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            buffer = []
            remaining = batch_size
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < batch_size:
        yield pa.concat_batches(buffer)
