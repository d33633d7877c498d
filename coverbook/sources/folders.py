"""Versioned, append-only output folders.

Overwriting a folder deletes its files before the new ones exist, so a failed job loses the data,
and a job cannot read the table it replaces. Instead, every write goes to a new numbered subfolder,
a *load*, which is committed once Spark writes its ``_SUCCESS`` marker. Its manifest lists the data
retained from earlier loads, so the latest committed load defines the full snapshot::

    fact/load=000001-full/           superseded
    fact/load=000002-full/           active in the partitions that later loads retained
    fact/load=000003-add-batch_7/    active: appended, labelled "batch_7"
    fact/load=000004-full/           no _SUCCESS: ignored

Each folder supports one writer at a time. Superseded loads are left to storage retention policies.
"""

import json
import re
from collections.abc import Callable, Sequence
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Inbox reader options. By default a stream skips files over a week older than the newest one.
INBOX_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

# Forces writers to create the ``_SUCCESS`` marker, even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_LOAD_NAME_PATTERN = re.compile(r"load=(\d+)-[a-z]+(?:-(\w+))?")
_MANIFEST = "_manifest.json"


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location on any storage Spark can access."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, or an empty list. Storage errors propagate."""
    filesystem, path = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so the location is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", location)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file to signal completion."""
    filesystem, path = hadoop_path(spark, location)
    filesystem.createNewFile(path)


def write_json(spark: SparkSession, location: str, content: dict) -> None:
    """Write a small JSON file, which must not already exist."""
    filesystem, path = hadoop_path(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(json.dumps(content).encode())


def read_json(spark: SparkSession, location: str) -> dict:
    """Read and parse a small JSON file."""
    filesystem, path = hadoop_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return json.loads(stream.readAllBytes())


class Load(NamedTuple):
    """A single write to a `LoadFolder`."""

    number: int
    label: str | None
    name: str


class Snapshot(NamedTuple):
    """A point-in-time view of a `LoadFolder`, unaffected by later loads.

    ``parts`` lists its data subfolders: whole loads or individual partitions. ``retractions`` lists
    the loads that wrote tombstones for earlier rows, keyed by the ``identity`` columns.
    """

    schema: StructType
    partition_by: str | None = None
    parts: Sequence[str] = ()
    retractions: Sequence[str] = ()
    identity: Sequence[str] = ()


class LoadFolder:
    """A versioned folder whose current contents are defined by its latest committed load."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = location.rstrip("/")

    def snapshot(self, version: int | None = None) -> Snapshot | None:
        """Return the snapshot at ``version`` (default: latest), or None if no such load exists."""
        latest = self._newest(lambda load: version in (None, load.number))
        if latest is None:
            return None
        retained = Snapshot(
            **read_json(self._spark, f"{self.location}/{latest.name}/{_MANIFEST}")
        )
        parts = [*retained.parts, latest.name]
        return retained._replace(
            schema=StructType.fromJson(retained.schema), parts=parts
        )

    def version(self) -> int:
        """Return the version of the latest committed load, or 0 if there is none."""
        latest = self._newest(lambda load: True)
        return latest.number if latest else 0

    def has_label(self, label: str) -> bool:
        """Return whether a committed load has this label."""
        return self._newest(lambda load: load.label == label) is not None

    def labels(self) -> set[str]:
        """Return the labels of all committed loads."""
        return {load.label for load in self._loads("/_SUCCESS") if load.label}

    def partitions(self, snapshot: Snapshot) -> dict[str, int]:
        """Map each partition path in a partitioned snapshot to its integer partition value."""
        parts = [part for part in snapshot.parts if "/" in part]
        for load in [part for part in snapshot.parts if "/" not in part]:
            paths = find_paths(self._spark, f"{self.location}/{load}/*=*")
            parts += [f"{load}/{path.rpartition('/')[2]}" for path in paths]
        return {part: int(part.rpartition("=")[2]) for part in parts}

    def write(
        self,
        kind: str,
        label: str | None,
        retained: Snapshot,
        save: Callable[[str], None],
    ):
        """Write a new load on top of the ``retained`` snapshot.

        ``save`` is called with the load name and must write the ``_SUCCESS`` marker last.
        """
        version = max((load.number for load in self._loads()), default=0) + 1
        name = f"load={version:06d}-{kind}" + (f"-{label}" if label else "")
        if not _LOAD_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"Not a valid name for a load: {name!r}")
        if kind == "patch":
            retained = retained._replace(retractions=[*retained.retractions, name])
        manifest = retained._replace(schema=retained.schema.jsonValue())._asdict()
        write_json(self._spark, f"{self.location}/{name}/{_MANIFEST}", manifest)
        save(name)

    def _loads(self, marker: str = "") -> list[Load]:
        paths = find_paths(self._spark, f"{self.location}/load=*{marker}")
        matches = [
            _LOAD_NAME_PATTERN.fullmatch(path.removesuffix(marker).split("/")[-1])
            for path in paths
        ]
        return sorted(
            Load(int(match[1]), match[2], match[0]) for match in matches if match
        )

    def _newest(self, predicate: Callable[[Load], bool]) -> Load | None:
        """Return the latest committed load matching ``predicate``.

        Stops at the first match to avoid storage requests for older loads.
        """
        for load in filter(predicate, reversed(self._loads())):
            filesystem, marker = hadoop_path(
                self._spark, f"{self.location}/{load.name}/_SUCCESS"
            )
            if filesystem.exists(marker):
                return load
        return None
