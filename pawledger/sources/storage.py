"""Where jobs keep their tables, and how a table is replaced atomically.

Jobs write under a work folder taken from the session: the shared folder
the cluster names in ``spark.checkpoint.dir``. Nothing is ever rewritten or
deleted. Each version of a table has its own folder, named by a fingerprint
of the job's inputs, and every attempt to write it goes to a new
``attempt=<id>`` folder inside; an attempt counts only once Spark's job
commit has left its ``_SUCCESS`` marker, and readers are pointed at
committed attempts only. A rerun over the same inputs finds the committed
attempt and reuses it; an attempt that a stopped run left half written is
ignored.

Every table has one current version. Its name is the last entry of the
table's ``current`` folder: an empty file whose name holds a running number,
the version and the attempt. Making such a file is atomic, so readers see the
old version or the new one and never a mixture.
"""

from __future__ import annotations

import functools
import hashlib
import pathlib
import re
import uuid
import zipfile
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


NAMESPACE_CONF = "spark.pawledger.namespace"
# Version of the folder layout below the work folder; state written under
# another layout is never read.
LAYOUT = "layout-3"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared checkpoint folder, optionally in
    the namespace named by ``spark.pawledger.namespace`` (separate
    environments or runs sharing one checkpoint folder)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set: it must name a folder shared by the cluster")
    namespace = spark.conf.get(NAMESPACE_CONF, None)
    return "/".join([base.rstrip("/"), "pawledger", LAYOUT, *([namespace] if namespace else []), *parts])


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file-system scheme, as Spark reports file paths."""
    p, fs = _jvm_path(spark, path)
    return fs.makeQualified(p).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


# How Hadoop describes a file; the access time, which reading changes, is left out.
_FILE_STATUS = re.compile(r"\{path=([^;]*);.*?\blength=(\d+);.*?\bmodification_time=(\d+);")


def _plain_path(path: str) -> str:
    """A path without scheme and host."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path)


def input_fingerprint(spark: SparkSession, df: DataFrame, *salt: str) -> str:
    """A short digest of the files a DataFrame reads (path, length and
    modification time), plus ``salt``. The driver makes one call for the list
    of files and one for each folder, however many files there are."""
    jvm = spark.sparkContext._jvm
    as_text = jvm.org.apache.commons.lang3.ArrayUtils.toString
    # Spark reports its input files URL-encoded.
    files = [unquote(f) for f in re.split(r",(?=[A-Za-z][A-Za-z0-9+.-]*:/)", as_text(df._jdf.inputFiles())[1:-1])]
    wanted = {_plain_path(f) for f in files if f}
    h = hashlib.sha256()
    matched = set()
    for parent in sorted({f.rsplit("/", 1)[0] for f in files if f}):
        p, fs = _jvm_path(spark, parent)
        for path, length, changed in sorted(_FILE_STATUS.findall(as_text(fs.listStatus(p)))):
            if _plain_path(path) in wanted:
                matched.add(_plain_path(path))
                h.update(f"{path}|{length}|{changed}\n".encode())
    if matched != wanted:
        # Without its state a changed file would pass for an unchanged one.
        raise RuntimeError(f"no file status for {len(wanted - matched)} input files, such as {min(wanted - matched)}")
    for s in salt:
        h.update(s.encode())
    return h.hexdigest()[:16]


def committed_attempts(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``<pattern>/attempt=*`` whose write has committed,
    found with one listing call; sorted by path."""
    p, fs = _jvm_path(spark, f"{pattern.rstrip('/')}/attempt=*/_SUCCESS")
    found = fs.globStatus(p) or []
    return sorted(st.getPath().getParent().toString() for st in found)


def new_attempt(base: str) -> str:
    """A new, unused attempt folder under ``base``."""
    return f"{base.rstrip('/')}/attempt={uuid.uuid4().hex[:16]}"


def write_version(df: DataFrame, base: str, *, reuse: bool = True, fmt: str = "parquet",
                  options: dict | None = None, by: Sequence[str] = ()) -> str:
    """Writes ``df`` to a new attempt folder under ``base``, with a part of its
    own for each value of ``by``, and returns it; with ``reuse``, a committed
    attempt already under ``base`` is returned instead and nothing is written."""
    spark = df.sparkSession
    if reuse:
        done = committed_attempts(spark, base)
        if done:
            return done[0]
    path = new_attempt(base)
    df.write.partitionBy(*by).format(fmt).options(**(options or {})).save(path)
    return qualified_path(spark, path)


def written_parts(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Value -> folder of every part that a version written by ``column`` has."""
    p, fs = _jvm_path(spark, f"{path}/{column}=*")
    folders = [st.getPath().toString() for st in fs.globStatus(p) or []]
    return {folder.rsplit("=", 1)[1]: folder for folder in folders}


def _current_entries(spark: SparkSession, table: str) -> list[str]:
    p, fs = _jvm_path(spark, f"{table.rstrip('/')}/current/*")
    return sorted(st.getPath().getName() for st in fs.globStatus(p) or [])


def current_setter(spark: SparkSession) -> Callable[[str], None]:
    """:func:`set_current` for many versions in a row: the entries of each
    table are listed only once."""
    new_path, last, systems = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, {}, {}

    def make_current(path: str) -> None:
        table, _, version = path.rstrip("/").rpartition("/v=")
        target = "v=" + version.replace("/", ".")
        if table not in last:
            entries = _current_entries(spark, table)
            number, _, name = entries[-1].partition(".") if entries else ("-1", "", "")
            last[table], systems[table] = (int(number), name), _jvm_path(spark, table)[1]
        number, name = last[table]
        if name != target:
            systems[table].create(new_path(f"{table}/current/{number + 1:012d}.{target}"), False).close()
            last[table] = number + 1, target

    return make_current


def set_current(spark: SparkSession, path: str) -> None:
    """Makes the committed attempt ``<table>/v=<version>/attempt=<id>``, or one
    part of it, the current version of its table."""
    current_setter(spark)(path)


def current_path(spark: SparkSession, table: str) -> str | None:
    """The folder of the current version of the table at ``table``, or None."""
    entries = _current_entries(spark, table)
    return qualified_path(spark, f"{table.rstrip('/')}/" + "/".join(entries[-1].split(".")[1:])) if entries else None


def read_current(spark: SparkSession, name: str) -> DataFrame:
    """The current version of table ``name`` in the work folder, whichever
    job wrote it last."""
    path = current_path(spark, work_dir(spark, "tables", name))
    if path is None:
        raise LookupError(f"table {name} was never written")
    return spark.read.parquet(path)


def version_name(path: str) -> str:
    """A name for the written version at ``path``, for tables derived from it."""
    version, attempt = path.rstrip("/").rsplit("/", 2)[-2:]
    return f"{version.removeprefix('v=')}-{attempt.removeprefix('attempt=')}"


@functools.cache
def _code_digest() -> bytes:
    """A digest of the library's source, which holds the rules of every table."""
    root, h = pathlib.Path(__file__).parent.parent, hashlib.sha256()
    # An archive that was given to spark-submit holds the same files.
    if root.is_dir():
        for path in sorted(root.rglob("*.py")):
            h.update(path.relative_to(root).as_posix().encode() + path.read_bytes())
    else:
        with zipfile.ZipFile(next(p for p in root.parents if p.is_file())) as archive:
            for name in sorted(n for n in archive.namelist() if n.endswith(".py")):
                h.update(name.encode() + archive.read(name))
    return h.digest()


# Numbers that Spark gives to columns and variables anew in every session.
_SESSION_NUMBERS = re.compile(r"#\d+L?|(?<=[a-z])_\d+\b|\bplan_id=\d+")


def versioned(df: DataFrame, inputs: str) -> str:
    """A version name for a table derived from ``inputs`` (a fingerprint): it
    changes with the inputs, with the query that defines the table, and with
    the library's code, and is the same in every session."""
    plan = _SESSION_NUMBERS.sub("", df._jdf.queryExecution().analyzed().toString())
    return f"{inputs}-{hashlib.sha256(_code_digest() + plan.encode()).hexdigest()[:8]}"


def replace_table(df: DataFrame, root: str, name: str, inputs: str) -> str:
    """Makes ``df`` the current version of table ``name`` under ``root`` and
    returns its folder. A version already written from the same ``inputs``
    by the same query is used again."""
    path = write_version(df, f"{root.rstrip('/')}/{name}/v={versioned(df, inputs)}")
    set_current(df.sparkSession, path)
    return path


def write_parts(df: DataFrame, root: str, name: str, inputs: str, by: str,
                values: Sequence[str]) -> tuple[str, dict[str, str]]:
    """Writes table ``name`` once for each of ``values`` of the column ``by``,
    all in one job, and makes none of them current. Returns the folder of all
    and value -> folder; a value without rows has an empty table."""
    base = f"{root.rstrip('/')}/{name}/v={versioned(df, inputs)}"
    path = write_version(df, base, by=[by])
    parts = written_parts(df.sparkSession, path, by)
    if not parts.keys() >= set(values):
        empty = write_version(df.drop(by).where("false"), f"{base}-empty")
        parts = {**dict.fromkeys(values, empty), **parts}
    return path, parts


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a new folder under the work folder and reads it
    back, cutting its lineage so that a lost executor recomputes from the
    written files."""
    spark = df.sparkSession
    path = work_dir(spark, "stage", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.parquet(path)
