"""Keep silver current from a bronze stream by upserting the latest sighting of each posting.

Each micro-batch is added with :func:`jobtide.plans.jobs.add_to_silver`, which
does not read what is stored: sightings of a posting compete when silver is read,
under the same order as in a full rebuild. Latest-wins merging is idempotent and
order-independent, so a micro-batch replayed after a restart, or a late row
arriving after a newer sighting, changes nothing unless it wins. The
source's progress lives in the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jobtide.plans import jobs


def start_silver_upsert(bronze_stream: DataFrame, silver_path: str, checkpoint: str,
                        trigger: dict | None = None, now=None) -> StreamingQuery:
    """Start the upsert query; silver (and its winners table) must already exist.

    An empty silver created by :func:`jobtide.plans.jobs.build_silver` over an
    empty bronze frame is a valid starting point.
    """
    trigger = trigger or {"availableNow": True}

    def upsert(batch: DataFrame, batch_id: int) -> None:
        jobs.add_to_silver(batch, silver_path, now)

    return (bronze_stream.writeStream
            .foreachBatch(upsert)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start())
