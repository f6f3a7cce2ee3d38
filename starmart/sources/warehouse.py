"""The warehouse store: two layers of Parquet tables under one root folder, changed as a whole.

Tables are addressed by layer (``raw_data`` for staging extracts, ``transformed_data`` for
dimensions and facts) and name, written whole or in batches, and read back under their declared schema.
Path tables need no metastore, so the same code runs on any cluster whose executors share the root.

Every write goes to a folder of its own, ``<root>/<layer>/<table>/<id>``, which is never written again.  A version
of the warehouse is one small file, ``<root>/versions/<number>.json``, that lists the folders of all tables and the extracts applied so
far; the highest number is current.  Steps inside ``with warehouse.change():`` see each other's tables, and all of
them become current with the one file written at the end.  A change that fails or is cut off leaves the
version before it current and whole, and folders that two versions share are stored once.

Dimensions and facts hold a ``load_batch`` column: a full refresh writes batch ``full`` and each later extract (or
stream micro-batch) its own, so an increment only writes its own rows and a rerun can neither lose nor double them.
Tables whose rows are corrected are stored in parts by a hash of the row's number, and only parts with a changed row are written again.

Folders of earlier versions stay, for ``at`` and ``restore``; ``superseded_folders`` lists
those that can be deleted once they are not wanted any more.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import model
from starmart.session import COMPRESSION, remove_folder

BATCH = "load_batch"
FULL_BATCH = "full"
VERSIONS = "versions"
#: Tables stored in load batches, and other tables with declared columns.
_BATCHED = {
    **model.DIMENSION_DDL,
    **model.FACTS,
    model.INCREMENTS: model.INCREMENT_DDL,
    model.SALES_REPORTS: model.SALES_REPORTS_DDL,
}
_WHOLE = {
    **model.STAGING,
    model.SALES_LINES: model.SALES_LINES_DDL,
    model.SALES_LINE_KEYS: model.SALES_LINE_KEYS_DDL,
    **{model.SUMMARY + fact: model.SUMMARY_DDL for fact in model.FACTS},
}


#: Table folders and version files that this process made; others are never deleted.
_made_here: set[str] = set()


class ChangedMeanwhile(RuntimeError):
    """Another writer published a version while this change was under way."""


class Warehouse:
    """A two-layer table store rooted at a folder shared by all executors."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pinned = version
        self._known: dict[int, dict] = {0: {"tables": {}, "applied": []}}
        # The state that an open change has built so far, and the folders it wrote.
        self._pending: dict | None = None
        self._written: list[str] = []
        self._lock = threading.RLock()

    # Versions

    def _hadoop(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")
        return hadoop_path, hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def version(self) -> int:
        """Number of the version that is read: the current one, unless this warehouse is fixed to another; 0 before any load."""
        if self._pinned is not None:
            return self._pinned
        folder, fs = self._hadoop(VERSIONS)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0] != "."), default=0)

    def at(self, version: int | None = None) -> Warehouse:
        """This warehouse fixed to one version (by default the current one), for reading several tables that belong together."""
        return Warehouse(self.spark, self.root, self.version if version is None else version)

    def _state(self) -> dict:
        if self._pending is not None:
            return self._pending
        return self._stated(self.version)

    def _stated(self, version: int) -> dict:
        if version not in self._known:
            path, fs = self._hadoop(f"{VERSIONS}/{version:010d}.json")
            stream = fs.open(path)
            try:
                self._known[version] = json.loads(bytes(stream.readAllBytes()))
            finally:
                stream.close()
        return self._known[version]

    def _publish(self, state: dict, after: int) -> None:
        """Make ``state`` the version that follows ``after``: written aside, then renamed, so it is never seen in part."""
        target, fs = self._hadoop(f"{VERSIONS}/{after + 1:010d}.json")
        aside, _ = self._hadoop(f"{VERSIONS}/.{uuid.uuid4().hex}.json")
        stream = fs.create(aside, False)
        try:
            stream.write(bytearray(json.dumps(state).encode()))
        finally:
            stream.close()
        if fs.exists(target) or not fs.rename(aside, target):
            fs.delete(aside, False)
            raise ChangedMeanwhile(f"version {after + 1} of {self.root} was published by another writer")
        _made_here.add(f"{self.root}/{VERSIONS}/{after + 1:010d}.json")

    @contextmanager
    def change(self) -> Iterator[Warehouse]:
        """Make all writes inside current together, or none of them; a change inside another one belongs to it."""
        with self._lock:
            outer = self._pending is None
            if outer:
                base = self.version
                self._pending, self._written = self._editable(base), []
        if not outer:
            yield self
            return
        try:
            yield self
            self._publish(self._pending, base)
        except BaseException:
            for folder in self._written:
                remove_folder(self.spark, folder)
            raise
        finally:
            self._pending = None

    @contextmanager
    def _edited(self) -> Iterator[dict]:
        """The open change's state, or a copy of the current one that becomes the next version."""
        with self._lock:
            if self._pending is not None:
                yield self._pending
                return
            base = self.version
            state = self._editable(base)
            yield state
            self._publish(state, base)

    def _editable(self, version: int) -> dict:
        if self._pinned is not None:
            raise ValueError("a warehouse fixed to one version can only be read")
        return deepcopy(self._stated(version))

    def restore(self, version: int) -> int:
        """Make the tables of an earlier version current again, as a new version; return its number."""
        with self._lock:
            self._publish(self._stated(version), self.version)
            return self.version

    def superseded_folders(self, keep_from: int) -> list[str]:
        """Folders that only versions before ``keep_from`` use."""
        _, fs = self._hadoop(VERSIONS)
        there = [v for v in range(1, self.version + 1) if fs.exists(self._hadoop(f"{VERSIONS}/{v:010d}.json")[0])]
        kept = {f for v in there if v >= keep_from for f in self._folders(v)}
        return sorted({f for v in there if v < keep_from for f in self._folders(v)} - kept)

    def drop_superseded(self) -> list[str]:
        """Give up all versions before the current one: delete what this process wrote for them, and return the other folders.

        Those are left to whoever keeps the store, since only they know who else reads them.
        """
        current, left = self.version, []
        for folder in self.superseded_folders(current):
            if folder in _made_here:
                remove_folder(self.spark, folder)
            else:
                left.append(folder)
        for version in range(1, current):
            file = f"{self.root}/{VERSIONS}/{version:010d}.json"
            if file in _made_here:
                remove_folder(self.spark, file)
        return left

    def _folders(self, version: int) -> list[str]:
        return [self._located(f) for parts in self._stated(version)["tables"].values() for found in parts.values() for f in found]

    # Tables

    def _located(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def exists(self, layer: str, name: str) -> bool:
        return f"{layer}/{name}" in self._state()["tables"]

    def table(self, layer: str, name: str, ddl: str | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a stored table, or some of its parts; with ``ddl`` the columns are selected in declared order."""
        reader = self.spark.read
        if name in _BATCHED:
            reader = reader.schema(f"{_BATCHED[name]}, {BATCH} string")
        elif name in _WHOLE:
            reader = reader.schema(_WHOLE[name])
        stored = self._state()["tables"].get(f"{layer}/{name}")
        if stored is None:
            raise LookupError(f"{self.root} has no table {layer}.{name}")
        wanted = stored if parts is None else [p for p in parts if p in stored]
        folders = [self._located(f) for p in wanted for f in stored[p]]
        if folders:
            df = reader.parquet(*folders)
        else:  # no part is left: the declared columns without rows
            df = self.spark.createDataFrame([], f"{_BATCHED[name]}, {BATCH} string" if name in _BATCHED else _WHOLE[name])
        if ddl is None:
            return df
        return df.select(*[F.col(c) for c in model.columns(ddl)])

    def _write(self, layer: str, name: str, df: DataFrame, part: str, others: bool, earlier: bool = False) -> DataFrame:
        """Store ``df`` as a part of the table, beside ``others`` or alone, and after the part's ``earlier`` rows or in their place."""
        folder = f"{layer}/{name}/{uuid.uuid4().hex}"
        try:
            df.write.option("compression", COMPRESSION).parquet(self._located(folder))
        except BaseException:
            remove_folder(self.spark, self._located(folder))
            raise
        _made_here.add(self._located(folder))
        with self._edited() as state:
            self._written.append(self._located(folder))
            parts = state["tables"].get(f"{layer}/{name}", {}) if others else {}
            parts[part] = [*(parts.get(part, []) if earlier else []), folder]
            state["tables"][f"{layer}/{name}"] = parts
        return self.table(layer, name)

    def replace(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the whole table, discarding earlier rows; return the stored table."""
        return self._write(layer, name, df, "", others=False)

    def append(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Add ``df``'s rows to the table (creating it if absent); return the stored table."""
        return self._write(layer, name, df, "", others=True, earlier=True)

    def replace_batched(self, layer: str, name: str, df: DataFrame, batch: str = FULL_BATCH) -> DataFrame:
        """Replace the whole table with ``df`` stored as one load batch."""
        return self._write(layer, name, df.withColumn(BATCH, F.lit(batch)), batch, others=False)

    def put_batch(self, layer: str, name: str, df: DataFrame, batch: str) -> DataFrame:
        """Write ``df`` as load batch ``batch``, replacing only that batch's earlier rows."""
        return self._write(layer, name, df.withColumn(BATCH, F.lit(batch)), batch, others=True)

    def extend_batch(self, layer: str, name: str, df: DataFrame, batch: str) -> DataFrame:
        """Add ``df``'s rows to load batch ``batch``, keeping what it holds."""
        return self._write(layer, name, df.withColumn(BATCH, F.lit(batch)), batch, others=True, earlier=True)

    def put_parts(self, layer: str, name: str, df: DataFrame, part_col: str, replaced: Iterable[str] | None = None, gathered: bool = False) -> DataFrame:
        """Store ``df`` in one part per value of ``part_col``, in place of the ``replaced`` parts (by default of all).

        ``gathered`` tells that rows need no shuffle by part: few tasks hold rows of the same part already, or parts are few and large.

        Parts that are not named keep their files; a replaced part without new rows goes.
        """
        folder = f"{layer}/{name}/{uuid.uuid4().hex}"
        try:
            # One task per part, so that a part is few files.
            (df if gathered else df.repartition(part_col)).write.option("compression", COMPRESSION).partitionBy(part_col).parquet(self._located(folder))
        except BaseException:
            remove_folder(self.spark, self._located(folder))
            raise
        path, fs = self._hadoop(folder)
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        with self._edited() as state:
            self._written.append(self._located(folder))
            parts = {} if replaced is None else dict(state["tables"].get(f"{layer}/{name}", {}))
            for part in replaced or ():
                parts.pop(part, None)
            for n in names:
                if n.startswith(f"{part_col}="):
                    _made_here.add(self._located(f"{folder}/{n}"))
                    parts[unquote(n.removeprefix(f"{part_col}="))] = [f"{folder}/{n}"]
            state["tables"][f"{layer}/{name}"] = parts
        return self.table(layer, name)

    def parts(self, layer: str, name: str) -> dict[str, list[str]]:
        """The table's parts (load batches or buckets) and the folders that hold them; a folder's rows never change."""
        return dict(self._state()["tables"].get(f"{layer}/{name}", {}))

    def publish(self) -> None:
        """Give the stored tables SQL names: ``raw_data.<table>`` and ``transformed_data.<table>``.

        The names show the version that is current now; publish again after a later load.
        """
        tables = self._state()["tables"]
        for layer in (model.RAW, model.TRANSFORMED):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            for name, ddl in {**_WHOLE, **_BATCHED}.items():
                found = [f.split("/", 2)[-1] for part in tables.get(f"{layer}/{name}", {}).values() for f in part]
                if found:
                    columns = ", ".join(f"`{c}`" for c in model.columns(ddl))
                    files = f"parquet.`{self.root}/{layer}/{name}/{{{','.join(found)}}}`"
                    self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT {columns} FROM {files}")

    # Applied extracts

    def applied(self, extract: str, step: str) -> bool:
        return [extract, step] in self._state()["applied"]

    def extracts(self, step: str) -> list[str]:
        """Extracts for which ``step`` was recorded."""
        return [e for e, s in self._state()["applied"] if s == step]

    def record_applied(self, extract: str, step: str) -> None:
        with self._edited() as state:
            state["applied"].append([extract, step])

    def forget_increments(self) -> None:
        """Leave out the later extracts that belong to the load about to be replaced, and that they were applied."""
        with self._edited() as state:
            state["applied"] = []
            for layer, name in ((model.TRANSFORMED, model.INCREMENTS), (model.RAW, model.SALES_REPORTS), (model.RAW, model.SALES_LINES)):
                state["tables"].pop(f"{layer}/{name}", None)
