"""Reading source tables and keeping warehouse tables on plain Parquet.

Parquet has no transactions, so a table that is rewritten in place could be
seen half written, or lost if the job dies after deleting the old files.  The
:class:`TableStore` never changes a file.  A writer always writes a new version
of a table, into a folder of its own (``<root>/<table>/v000001`` ...), and then
publishes it: a small numbered file (``<root>/_published/000001.json`` ...)
names the version of every table that readers see.  Publishing is one rename,
so it switches one table or several at once.  A write that fails leaves nothing
but an unused folder behind, and going back to an earlier state is publishing
its versions again.  A table with no version yet can be seeded from an existing
Parquet path (for example the current warehouse tables).

Large tables are kept by month.  A version of such a table lists a folder per
month (``_months.json``), most of which belong to earlier versions: a writer
replaces only the months it touches.  The list also holds each month's newest
load stamp, so that a read of rows loaded since a given time opens only months
that have some.

File operations go through the Hadoop FileSystem API of the session, so the
same code works on local disk, HDFS or an object store.  One writer at a time
is assumed; readers need no coordination.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas

_COMPRESSION = "zstd"  # about a third smaller than Spark's default
_PUBLISHED = "_published"
_MONTHS = "_months.json"
MONTH = "month"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema: no inference, pruned columns, pushed filters."""
    return spark.read.schema(schema).parquet(path)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the eight source extracts, by its declared schema."""
    return read_typed(spark, table_path(folder, name), schemas.SOURCES[name])


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, folder, name) for name in schemas.SOURCES}


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four star tables as stored in ``folder``."""
    return {
        name: read_typed(spark, table_path(folder, name), schema)
        for name, schema in schemas.STAR.items()
    }


#: Tables of the following batch, and the extracts that each of them holds.
NEXT_BATCH = {
    "craft_orders_next": ["craft_market_wide", "craft_market_orders_customers", "craft_market_orders", "craft_products_orders"],
    "craft_market_masters_products_next": ["craft_market_masters_products"],
    "craft_market_craftsmans_next": ["craft_market_craftsmans"],
    "craft_customers_next": ["craft_market_customers", "external_customers"],
}


def read_next_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight extracts of the following batch, split by the extract that each row names."""
    found = {}
    for table, extracts in NEXT_BATCH.items():
        rows = spark.read.parquet(table_path(folder, table))
        for name in extracts:
            own = rows.where(rows["source_table"] == name) if "source_table" in rows.columns else rows
            found[name] = own.select(*schemas.SOURCES[name].fieldNames())
    return found


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table of many files) rather than a single file."""
    fs = _FS(spark, path)
    return bool(fs.fs.getFileStatus(fs.path(path)).isDirectory())


class _FS:
    """Thin access to the Hadoop FileSystem behind a path."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._root = jvm.org.apache.hadoop.fs.Path(root)
        self.fs = self._root.getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p)) if s.isDirectory()]

    def list_files(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p)) if s.isFile()]

    def write_text(self, p: str, text: str) -> None:
        """Write a new file, then rename it over ``p``, so that a reader never finds half a text."""
        new = self.path(f"{p}.{uuid.uuid4().hex}.new")
        out = self.fs.create(new, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        rename = self._jvm.org.apache.hadoop.fs.Options.Rename
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.fs.getUri(), self._conf)
        context.rename(self.fs.makeQualified(new), self.fs.makeQualified(self.path(p)), options)

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def _described(df: DataFrame, declared: T.StructType | None) -> DataFrame:
    """``df`` with the declared descriptions of its columns, which computed columns have lost."""
    if declared is None:
        return df
    metadata = {f.name: f.metadata for f in declared if f.metadata}
    return df.select(*[F.col(c).alias(c, metadata=metadata[c]) if c in metadata else F.col(c) for c in df.columns])


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self._fs = _FS(spark, self.root)

    # -- versions -----------------------------------------------------------
    def _versions(self, name: str) -> list[int]:
        out = []
        for d in self._fs.list_dirs(f"{self.root}/{name}"):
            if d.startswith("v") and d[1:].isdigit():
                out.append(int(d[1:]))
        return sorted(out)

    def _next_version(self, name: str) -> int:
        existing = self._versions(name)
        return (existing[-1] if existing else 0) + 1

    def _vpath(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def state(self) -> int:
        """Number of the newest published state; 0 before anything was published."""
        return max((int(p.rsplit("/", 1)[1].removesuffix(".json")) for p in self.list_json(_PUBLISHED)), default=0)

    def published(self, state: int | None = None) -> dict[str, int]:
        """The version of each table in a published state, by default the newest."""
        number = self.state() if state is None else state
        return self.get_json(f"{_PUBLISHED}/{number:06d}.json") if number else {}

    def publish(self, versions: dict[str, int]) -> None:
        """Show readers these versions, all at once; other tables stay as they are."""
        number = self.state()
        self.put_json(f"{_PUBLISHED}/{number + 1:06d}.json", {**self.published(number), **versions})

    def restore(self, state: int) -> None:
        """Show readers every table as it was in an earlier state; tables created since are gone."""
        self.put_json(f"{_PUBLISHED}/{self.state() + 1:06d}.json", self.published(state))

    def current_version(self, name: str) -> int:
        """Published version; 0 means the seed (or nothing)."""
        return self.published().get(name, 0)

    def exists(self, name: str) -> bool:
        return self.current_version(name) > 0 or name in self.seeds

    def version_path(self, name: str, version: int) -> str:
        if version == 0:
            if name not in self.seeds:
                raise KeyError(f"table {name} has no published version")
            return self.seeds[name]
        return self._vpath(name, version)

    def months(self, name: str, version: int | None = None) -> dict[str, dict] | None:
        """Folder, rows, newest load stamp and highest id of each month; None for a table not kept by month."""
        v = self.current_version(name) if version is None else version
        return self.get_json(f"{name}/v{v:06d}/{_MONTHS}") if v else None

    # -- reads and writes ---------------------------------------------------
    def read(
        self,
        name: str,
        schema: T.StructType | None = None,
        version: int | None = None,
        months: list[str] | None = None,
        since: dt.datetime | None = None,
    ) -> DataFrame:
        """A table as published, or one of its versions.

        Of a table kept by month, ``months`` opens only those, and ``since`` only months with rows
        loaded after that time; both leave out files, not single rows.
        """
        schema = schema or schemas.WAREHOUSE_TABLES.get(name)
        v = self.current_version(name) if version is None else version
        parts = self.months(name, v)
        if parts is None:
            paths = [self.version_path(name, v)]
        else:
            paths = [
                f"{self.root}/{name}/{part['folder']}"
                for month, part in sorted(parts.items())
                if (months is None or month in months) and (since is None or (part["newest"] or "") > since.isoformat())
            ]
            if not paths:
                return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    def write(
        self,
        name: str,
        df: DataFrame,
        cluster_by: str | None = None,
        publish: bool = True,
    ) -> int:
        """Write ``df`` as the next version of ``name``, publish it unless told not to, and return its number.

        ``cluster_by`` gathers equal values of a column in few files, sorted, so that filters on it
        skip the others; adaptive execution splits and joins files to an even size.  The frame may
        read the previous version, since every write goes to a folder that did not exist before.
        """
        version = self._next_version(name)
        rows = _described(df, schemas.WAREHOUSE_TABLES.get(name))
        if cluster_by:
            rows = rows.hint("rebalance", F.col(cluster_by)).sortWithinPartitions(cluster_by)
        rows.write.mode("errorifexists").option("compression", _COMPRESSION).parquet(self._vpath(name, version))
        if publish:
            self.publish({name: version})
        return version

    def write_months(
        self,
        name: str,
        df: DataFrame,
        month: Column,
        id_col: str,
        base: int | None = None,
        replaced: list[str] | None = None,
        sort_by: list[str] | None = None,
        publish: bool = True,
        loaded: dt.datetime | None = None,
        gathered: bool = False,
    ) -> int:
        """Write the next version of a table kept by month, and return its number.

        Without ``replaced``, ``df`` is the whole table.  Otherwise the new version has ``df`` in place
        of those months of version ``base`` and shares the files of all others; ``df`` must hold rows of
        the replaced months only.  A month whose rows are all gone disappears.  ``loaded`` is the load
        stamp of tables without a column ``load_dttm``.  ``gathered`` says that the partitions of ``df``
        follow the months already, so that its rows need no shuffle.
        """
        version = self._next_version(name)
        folder = self._vpath(name, version)
        rows = _described(df, schemas.WAREHOUSE_TABLES.get(name)).withColumn(MONTH, F.coalesce(month, F.lit("none")))
        (
            (rows if gathered else rows.hint("rebalance", F.col(MONTH))).sortWithinPartitions(MONTH, *(sort_by or [id_col]))
            .write.mode("errorifexists").option("compression", _COMPRESSION).partitionBy(MONTH).parquet(folder)
        )
        # One small row per month reaches the driver.
        newest = F.max("load_dttm") if "load_dttm" in df.columns else F.lit(loaded and loaded.isoformat(sep=" ")).cast("timestamp_ntz")
        schema = T.StructType([*df.schema.fields, T.StructField(MONTH, T.StringType())])
        written = self.spark.read.schema(schema).parquet(folder).groupBy(MONTH).agg(
            F.count(F.lit(1)).alias("rows"), newest.alias("newest"), F.max(id_col).alias("highest")
        )
        parts = {} if replaced is None else {m: p for m, p in self.months(name, base).items() if m not in replaced}
        for row in written.collect():
            if row[MONTH] in parts:
                raise ValueError(f"{name} got rows of {row[MONTH]}, a month that is not replaced")
            parts[row[MONTH]] = {
                "folder": f"v{version:06d}/{MONTH}={row[MONTH]}", "rows": row["rows"],
                "newest": row["newest"] and row["newest"].isoformat(), "highest": row["highest"],
            }
        self.put_json(f"{name}/v{version:06d}/{_MONTHS}", parts)
        if publish:
            self.publish({name: version})
        return version

    # -- small JSON documents (run journals) --------------------------------
    def put_json(self, rel: str, doc: dict) -> None:
        self._fs.write_text(f"{self.root}/{rel}", json.dumps(doc, sort_keys=True))

    def list_json(self, folder: str) -> list[str]:
        names = self._fs.list_files(f"{self.root}/{folder}")
        return [f"{folder}/{name}" for name in names if name.endswith(".json")]

    def get_json(self, rel: str) -> dict | None:
        p = f"{self.root}/{rel}"
        if not self._fs.exists(p):
            return None
        return json.loads(self._fs.read_text(p))
