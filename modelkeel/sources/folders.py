"""Directory and small-file operations on any Hadoop-compatible file system.

Published output is never modified or deleted. Output is written to a hidden staging directory and then
renamed, and updates are published as new versions, so an interrupted job cannot corrupt existing data.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

_VERSION_NAME = re.compile(r"v[0-9]{9}")


class Location:
    """A path on a Hadoop file system. ``location / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: object) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @cached_property
    def _handle(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._handle)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def versions(self) -> list[Location]:
        """List the version directories, oldest first; the last is the current version."""
        return [self / name for name in self.names() if _VERSION_NAME.fullmatch(name)]

    def version(self, number: int) -> Location:
        """Return the directory for a version number, such as ``v000000002``."""
        return self / f"v{number:09d}"

    def last_version_number(self) -> int:
        """Return the current version number, or 0 if there are no versions."""
        return max((int(version.name[1:]) for version in self.versions()), default=0)

    def next_version(self) -> Location:
        """Return the directory that the next version will be published to."""
        return self.version(self.last_version_number() + 1)

    def write_text(self, text: str, overwrite: bool = False) -> None:
        """Write this file as UTF-8. It must not exist unless ``overwrite`` is set, which is only for hint files."""
        stream = self._file_system.create(self._handle, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read this file as UTF-8."""
        stream = self._file_system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write ``content`` to a new JSON file, preserving full double precision."""
        self.write_text(json.dumps(content))

    def read_json(self) -> Any:
        """Read this file as JSON."""
        return json.loads(self.read_text())

    def move_to(self, target: Location) -> None:
        """Rename this directory to ``target``, which must not exist."""
        self._file_system.mkdirs(target._handle.getParent())
        if target.exists() or not self._file_system.rename(
            self._handle, target._handle
        ):
            raise FileExistsError(
                f"Could not publish {target}; is another run writing there?"
            )

    @contextmanager
    def drafting(self) -> Iterator[Location]:
        """Yield a new hidden staging directory next to this one, and delete it on exit if it still exists."""
        staging_name = f"_draft-{self.name.replace('=', '-')}-{uuid.uuid4().hex}"
        staging_dir = Location(
            self.spark, self.path.removesuffix(self.name) + staging_name
        )
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._handle, True)

    @contextmanager
    def publishing(self) -> Iterator[Location]:
        """Yield a staging directory and rename it to this path if the block succeeds."""
        with self.drafting() as staging_dir:
            yield staging_dir
            staging_dir.move_to(self)

    def publish_once(self, write_fn: Callable[[Location], None]) -> Location:
        """Publish this directory using ``write_fn`` unless it already exists, and return it."""
        if not self.exists():
            with self.publishing() as staging_dir:
                write_fn(staging_dir)
        return self

    def publish_version(
        self, write_fn: Callable[[Location], None], run_key: str | None = None
    ) -> Location:
        """Publish and return the next version using ``write_fn``, or return the one ``run_key`` already published."""
        marker = f"_run-{run_key}"
        for version in reversed(self.versions()) if run_key else []:
            if (version / marker).exists():
                return version
        version = self.next_version()
        with version.publishing() as staging_dir:
            write_fn(staging_dir)
            if run_key:
                (staging_dir / marker).write_text("")
        return version
