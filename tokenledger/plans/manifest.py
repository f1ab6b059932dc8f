"""Versioned manifests: publish a set of written folders all at once, or not at all.

Plain Parquet has no transactions. Every write goes to a fresh folder that no reader knows
about; the change becomes visible when a new manifest version naming it is committed. A
version is a small JSON file written under a temporary name and renamed into place, so
readers see the previous version or the new one, never a mix. One writer per store.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession

_VERSION = re.compile(r"^v(\d{10})\.json$")


class Manifest:
    """The versions of one store's manifest, kept under ``root/_manifest``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._dir = self._Path(f"{self.root}/_manifest")
        self._fs = self._dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: list[str] = []

    def _versions(self) -> list[int]:
        if not self._fs.exists(self._dir):
            return []
        out = []
        for status in self._fs.listStatus(self._dir):
            m = _VERSION.match(status.getPath().getName())
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def exists(self) -> bool:
        return bool(self._versions())

    def current(self) -> tuple[int, dict]:
        """The latest committed version number and its content (0 and {} if none)."""
        versions = self._versions()
        if not versions:
            return 0, {}
        v = versions[-1]
        stream = self._fs.open(self._Path(f"{self.root}/_manifest/v{v:010d}.json"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return v, json.loads("\n".join(lines))

    def commit(self, expected_version: int, content: dict) -> int:
        """Publish ``content`` as the version after ``expected_version``.

        Fails if another version was committed meanwhile, leaving that one in place.
        """
        current, _ = self.current()
        if current != expected_version:
            raise RuntimeError(f"store changed during the write: {current} != {expected_version}")
        new = expected_version + 1
        self._fs.mkdirs(self._dir)
        tmp = self._Path(f"{self.root}/_manifest/.tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(content, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        target = self._Path(f"{self.root}/_manifest/v{new:010d}.json")
        if not self._fs.rename(tmp, target):
            self._fs.delete(tmp, False)
            raise RuntimeError(f"could not publish manifest version {new}")
        return new

    def new_folder(self, kind: str) -> str:
        """A fresh, unpublished folder for one write."""
        folder = f"{self.root}/{kind}/{uuid.uuid4().hex}"
        self._made.append(folder)
        return folder

    def remove_unnamed(self) -> list[str]:
        """Delete the folders handed out by this object that the current version doesn't name.

        Returns those that were deleted. Folders that came from anywhere else are never touched.
        """
        _, state = self.current()
        named = [*state["log"], *state["block_times"], *state["views"].values()]
        named += [*state.get("removed", []), *state.get("rejects", [])]
        named += [*state.get("changes", {}).values(), *state.get("arguments", {}).values()]
        removed = []
        for folder in self._made:
            if any(path == folder or path.startswith(f"{folder}/") for path in named):
                continue
            if self._fs.delete(self._Path(folder), True):
                removed.append(folder)
        self._made = [folder for folder in self._made if folder not in removed]
        return removed
