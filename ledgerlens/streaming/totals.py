"""Running per-school totals over a stream of ledger rows, published after every batch.

Rows arrive in any order; a later extract can restate a line, and an extract
can repeat a row.  Totals must count only the newest version of each line.

1. Each row is attributed on arrival (a stream-static join with the broadcast
   crosswalk-and-roster dimension).
2. Spark's state store holds the newest version of every line, in buckets of
   vouchers.  A batch gives back only changes: a line's new version with its
   school and month, and the version that it replaces, to be taken away.
3. The changes are added to the totals published last, and the new totals are
   published as a whole.

The newest version is the one with the latest extract time, so the result does
not depend on the order of arrival.  State and source offsets are committed by
Spark's checkpoint, and totals carry the number of their batch: a batch that is
replayed after a stop finds its totals published, or publishes them then.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.operators import attribution, ledger
from ledgerlens.schemas import LINE_KEY, MONEY_SUM
from ledgerlens.sources import versioned

#: Parts of the state that are read and written at once, for ledgers of up to a million lines.  Larger
#: ones take ``buckets_for`` their lines; the number is fixed for the life of a checkpoint.
BUCKETS = 256
LINES_PER_BUCKET = 5_000

CHANGES = "school string, year int, month int, amount decimal(18,2), sign int"
PLACE = ["school", "year", "month"]


def buckets_for(lines: int) -> int:
    """Number of buckets for a ledger expected to hold ``lines`` lines, so that a worker's memory doesn't grow with it."""
    return max(BUCKETS, -(-lines // LINES_PER_BUCKET))


def line_versions(rows: DataFrame, aliases: DataFrame, buildings: DataFrame) -> DataFrame:
    """Each ledger row reduced to what the totals need, with its school.

    ``school`` is NULL when the row is out of scope or unattributed; such a
    version still replaces an earlier counted one.
    """
    dim = attribution.bounded_broadcast(
        attribution.school_dimension(aliases, buildings).select("program", F.col("school").alias("_school"))
    )
    scoped = ledger.in_department() & ledger.is_school_program()
    return rows.join(dim, "program", "left").select(
        *LINE_KEY,
        F.col("extracted_at").alias("version"),
        F.when(scoped, F.col("_school")).alias("school"),
        "year",
        F.col("month_num").alias("month"),
        "amount",
    )


def _newest(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the newest version of each line of a bucket and give back what changed."""
    arrived = pd.concat(batches, ignore_index=True).assign(kept=False)
    held = pickle.loads(state.get[0]).assign(kept=True) if state.exists else arrived.iloc[:0]
    # Of equal versions the last one counts, here the one already held: a copy changes nothing.
    newest = pd.concat([arrived, held] if len(held) else [arrived]).sort_values("version", kind="stable").drop_duplicates(LINE_KEY, keep="last")
    new = newest[~newest["kept"].astype(bool)]
    replaced = held[pd.MultiIndex.from_frame(held[LINE_KEY]).isin(pd.MultiIndex.from_frame(new[LINE_KEY]))]
    state.update((pickle.dumps(newest.drop(columns="kept")),))
    for rows, sign in ((new, 1), (replaced, -1)):
        yield rows.loc[rows["school"].notna(), [*PLACE, "amount"]].assign(sign=sign)


def _published(spark: SparkSession, output_dir: str) -> dict[int, str]:
    """Folder of the totals of each completed batch; the names begin with its number."""
    folders = versioned.committed_subfolders(spark, output_dir)
    return {int(folder.rstrip("/").rsplit("/", 1)[-1].split("-")[0]): folder for folder in folders}


def _publisher(output_dir: str) -> Callable[[DataFrame, int], None]:
    def publish(changes: DataFrame, batch: int) -> None:
        spark = changes.sparkSession
        published = _published(spark, output_dir)
        if batch in published:
            return
        signed = changes.select(
            *PLACE, (F.col("amount") * F.col("sign")).cast(MONEY_SUM).alias("total"),
            F.col("sign").cast("long").alias("lines"), F.when(F.col("amount").isNotNull(), F.col("sign")).otherwise(0).cast("long").alias("amounts"),
        )
        if published:
            signed = signed.unionByName(spark.read.parquet(published[max(published)]))
        sums = [F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in (("total", MONEY_SUM), ("lines", "long"), ("amounts", "long"))]
        totals = signed.groupBy(*PLACE).agg(*sums).where("lines > 0")
        totals.write.parquet(f"{output_dir.rstrip('/')}/{batch:012d}-{uuid.uuid4().hex}")

    return publish


def start_running_totals(
    rows: DataFrame,
    aliases: DataFrame,
    buildings: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Start a stream that publishes totals per school and month under ``output_dir`` after every batch.

    Totals and checkpoint belong together: a new checkpoint over published
    totals would count lines twice, so it is refused.
    """
    spark = rows.sparkSession
    if _published(spark, output_dir) and not versioned.path_exists(spark, checkpoint_dir):
        raise ValueError(f"{output_dir} holds totals of another checkpoint; give a new folder or that checkpoint")
    versions = line_versions(rows, aliases, buildings).withColumn("version", F.unix_micros("version"))
    versions = versions.withColumn("bucket", F.pmod(F.xxhash64("voucher"), F.lit(buckets)))
    changes = versions.groupBy("bucket").applyInPandasWithState(_newest, CHANGES, "lines binary", "append", GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.foreachBatch(_publisher(output_dir)).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_running_totals(spark: SparkSession, output_dir: str, keys: Sequence[str]) -> DataFrame:
    """Total and number of attributed lines per ``keys`` (of school, year and month), as published last.

    ``total`` is NULL when none of a group's lines has an amount.
    """
    published = _published(spark, output_dir)
    if not published:
        raise ValueError(f"no completed batch under {output_dir}")
    latest = spark.read.parquet(published[max(published)])
    return latest.groupBy(*keys).agg(
        F.when(F.sum("amounts") > 0, F.sum("total")).cast(MONEY_SUM).alias("total"), F.sum("lines").alias("lines")
    )
