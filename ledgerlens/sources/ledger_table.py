"""The current ledger, stored in blocks of vouchers so that a merge writes little.

Vouchers are numbered as they are recorded, so the lines of one extract lie in
few runs of numbers, whatever the size of the ledger.  A run belongs to one
block, and a merge reads and rewrites only the blocks that its lines fall into.
Every commit adds a version folder with the blocks that changed.  The rows of a
block are those in the newest committed version that holds it, so a stopped
merge leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import LEDGER_SCHEMA, LINE_KEY
from ledgerlens.sources import versioned

SCHEMA = T.StructType(
    [
        *(LEDGER_SCHEMA[name] for name in LINE_KEY),
        *(LEDGER_SCHEMA[name] for name in ("month_num", "year", "vendor_name", "account", "account_desc", "dept_name", "program", "amount")),
        T.StructField("source", T.StringType()),
    ]
)

# Vouchers whose numbers differ in the last six digits only form a run.  Runs are
# hashed into a fixed number of blocks, which bounds the folders of a version.
# A block is written as several files, so that no task writes a whole one.
# Tables already written depend on the first two values.
RUN_DIGITS = 6
BLOCKS = 4096
FILES_PER_BLOCK = 32


def block() -> Column:
    """The block of a line's voucher."""
    run = F.regexp_replace("voucher", rf"[0-9]{{1,{RUN_DIGITS}}}\z", "")
    return F.pmod(F.xxhash64(run), F.lit(BLOCKS)).cast("int")


def touched_blocks(lines: DataFrame) -> set[int]:
    """Blocks that the lines fall into, ``BLOCKS`` at most."""
    return {row[0] for row in lines.select(block()).distinct().collect()}


def read(spark: SparkSession, table_path: str, blocks: Container[int] | None = None) -> DataFrame:
    """The current rows of the given blocks, or of all."""
    newest: dict[int, str] = {}
    for version in versioned.committed_subfolders(spark, table_path):
        newest |= {int(folder.rpartition("=")[2]): folder for folder in versioned.subfolders(spark, version)}
    folders = [folder for number, folder in sorted(newest.items()) if blocks is None or number in blocks]
    return spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)


def commit(spark: SparkSession, lines: DataFrame, table_path: str) -> str:
    """Write whole blocks as the table's next version and return its path."""
    path = versioned.begin_version(spark, table_path)
    file = F.pmod(F.xxhash64("voucher"), F.lit(FILES_PER_BLOCK))
    lines.select(*SCHEMA.names, block().alias("block")).repartition("block", file).write.partitionBy("block").parquet(path)
    return path
