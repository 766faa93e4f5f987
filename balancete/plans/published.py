"""Published loads: every load writes a new folder, and readers find it
through a marker that appears only when the load is complete.

Layout under the folder of one source::

    loads/<load id>/<table>          tables of one load, never overwritten
    published/<kind>-<fingerprint>.<time>-<load id>    one empty marker each

``kind`` says what the load holds (``registry`` or ``ledger``) and
``fingerprint`` identifies the input files it was made from. A reader lists
the markers once and takes the newest for its own input, so

* a load that stopped half-way has no marker and is never read,
* two processes loading the same source write different folders,
* a report that runs while a newer load is published keeps its tables, and
* a later session reuses the tables as long as the input is unchanged.

Old load folders are left for the owner of the warehouse to expire.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from balancete.plans.warehouse import Warehouse, create_marker, list_names, source_root
from balancete.sources.tables import table_path


def fingerprint(spark: SparkSession, source_dir: str, *tables: str) -> str:
    """Identifies the files of the named landed tables by path, length and
    modification time. Spark lists the files; their content is not read."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([table_path(source_dir, t) for t in tables])
    )
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row.n}x{abs(int(row.h or 0)):x}{'m' if (row.h or 0) < 0 else 'p'}"


def new_load(spark: SparkSession, source_dir: str, parent: Warehouse | None = None) -> Warehouse:
    """An empty warehouse in a folder of its own; tables it lacks are read
    from ``parent``."""
    load_id = uuid.uuid4().hex
    return Warehouse(spark, f"{source_root(spark, source_dir)}/loads/{load_id}", parent)


def publish(wh: Warehouse, source_dir: str, kind: str, source_print: str) -> None:
    """Make a finished load visible: one atomic file creation."""
    load_id = wh.root.rsplit("/", 1)[1]
    name = f"{kind}-{source_print}.{time.time_ns():020d}-{load_id}"
    create_marker(wh.spark, f"{source_root(wh.spark, source_dir)}/published/{name}")


def newest(spark: SparkSession, source_dir: str, kind: str, source_print: str) -> Warehouse | None:
    """The newest published load of this kind made from this input."""
    root = source_root(spark, source_dir)
    prefix = f"{kind}-{source_print}."
    found = sorted(n for n in list_names(spark, f"{root}/published") if n.startswith(prefix))
    return Warehouse(spark, f"{root}/loads/{found[-1].rsplit('-', 1)[1]}") if found else None
