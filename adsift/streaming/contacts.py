"""The contact history over arriving visits and phone requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adsift.operators.history import contact_events

CONTACT_SCHEMA = "kind string, user_id bigint, ad_id bigint, ts timestamp"
DELAY = "3 days"  # how far behind the latest event another one, or its repeat, may arrive


def new_contacts(events: DataFrame, delay: str = DELAY) -> DataFrame:
    """``kind, user_id, ad_id, ts`` of each event of a stream, repeats from any address left out.

    Each event is remembered until the stream is twice ``delay`` ahead of it, so the memory holds a few days' events
    however long the stream runs.  Events without a time, and those that come later than ``delay``, are left out.
    """
    timed = events.filter("ts IS NOT NULL").select("kind", "user_id", "ad_id", "ts")
    return timed.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["kind", "user_id", "ad_id", "ts"])


def follow_contacts(visits: DataFrame, phone_requests: DataFrame, run_dir: str, delay: str = DELAY) -> DataFrame:
    """Take in what the streams ``visits`` and ``phone_requests`` have that ``run_dir`` has not seen; return all contacts so far."""
    found = new_contacts(contact_events(visits, phone_requests), delay)
    writer = found.writeStream.format("parquet").option("checkpointLocation", f"{run_dir}/checkpoint")
    writer.trigger(availableNow=True).start(f"{run_dir}/contacts").awaitTermination()
    return visits.sparkSession.read.schema(CONTACT_SCHEMA).parquet(f"{run_dir}/contacts")
