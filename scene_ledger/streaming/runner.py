"""Write a stream to a store with exactly-once semantics.

Each micro-batch is one commit that records its batch ID. When Spark replays a batch after a
restart, the recorded ID shows that it was already applied. The checkpoint is kept inside the
store, so the two cannot be reset independently.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scene_ledger.sources.formats import read_feed
from scene_ledger.sources.store import Store, Version
from scene_ledger.sources.tables import Table


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A streaming query and the logic that applies each micro-batch to the store.

    Attributes:
        feeds: The table definitions of the input streams.
        stage: Applies a batch to a version and returns a draft of the next version.
        prepare: The streaming transformation, which takes one stream per feed.
    """

    name: str
    feeds: Sequence[Table]
    stage: Callable[[Version, DataFrame], Version]
    prepare: Callable[..., DataFrame] = lambda df: df
    output_mode: str = "append"

    def start(
        self, store: Store, *streams: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Trigger at the interval `every` (e.g. `10 seconds`) or, if unset, drain and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{store.root}/_streams/{self.name}")
            .foreachBatch(
                lambda batch_df, batch_id: self.commit_batch(store, batch_df, batch_id)
            )
            .trigger(**trigger)
            .start()
        )

    def drain(
        self, store: Store, *folders: str, max_files: int | None = None
    ) -> Version:
        """Process all new files in the feed folders, then stop."""
        streams = (
            read_feed(store.spark, folder, table, max_files)
            for folder, table in zip(folders, self.feeds, strict=True)
        )
        self.start(store, *streams).awaitTermination()
        return store.latest()

    def commit_batch(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch unless it has already been committed to the store."""

        def apply_batch(version: Version) -> Version:
            last_batch_id = self.last_batch(version)
            if last_batch_id is None or batch_id > last_batch_id:
                return self.stage(version, batch_df).mark(self._mark, batch_id)
            # Spark saves the state of an aggregation only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return version

        store.update(apply_batch)

    def last_batch(self, version: Version) -> int | None:
        """Return the ID of the last batch committed as of this version, or None if none was."""
        return version.marks.get(self._mark)

    @property
    def _mark(self) -> str:
        return f"stream:{self.name}"
