"""Tables with versions: each is published in one step, and all earlier ones stay readable.

A snapshot table is a folder with data below ``data/`` and one small manifest for
each version below ``versions/``.  A version exists once its manifest does, and the
manifest is written last and moved into place, so a run that dies midway changes
nothing for readers.  A manifest names the data folders of its version; versions can
share them, so what did not change is not written again.  One job at a time may
publish to a table.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pomona.sources.features import write_features
from pomona.sources.files import _fs_and_base


@dataclass(frozen=True)
class Version:
    """One published state: the data folders of each named part, and free notes."""

    number: int
    parts: dict[str, list[str]]
    notes: dict = field(default_factory=dict)


class SnapshotTable:
    """A folder of published versions."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _manifests(self):
        from pyarrow.fs import FileSelector

        fs, base = _fs_and_base(self.location)
        return fs, f"{base}/versions", FileSelector(f"{base}/versions", allow_not_found=True)

    def numbers(self) -> list[int]:
        """All published versions, oldest first."""
        fs, _, selector = self._manifests()
        names = [info.base_name for info in fs.get_file_info(selector)]
        return sorted(int(name[:-5]) for name in names if name.endswith(".json"))

    def version(self, number: int | None = None) -> Version | None:
        """One version, the latest by default; None if nothing is published yet."""
        numbers = self.numbers()
        if number is None:
            if not numbers:
                return None
            number = numbers[-1]
        elif number not in numbers:
            raise ValueError(f"{self.location} has no version {number}")
        fs, folder, _ = self._manifests()
        with fs.open_input_stream(f"{folder}/{number:010d}.json") as f:
            return Version(number, **json.loads(f.read()))

    def write(self, rows: DataFrame) -> str:
        """Store rows in a new data folder and return its name; readers see it once a version names it."""
        name = f"data/{uuid.uuid4().hex}"
        write_features(rows, f"{self.location}/{name}", mode="errorifexists")
        return name

    def read(self, part: str = "rows", number: int | None = None) -> DataFrame | None:
        """A part of one version (the latest by default); None if it has no data."""
        version = self.version(number)
        folders = version.parts.get(part, []) if version else []
        return self.spark.read.parquet(*[f"{self.location}/{name}" for name in folders]) if folders else None

    def publish(self, parts: dict[str, list[str]], notes: dict | None = None) -> Version:
        """Make the given data folders the next version."""
        version = Version((self.numbers() or [0])[-1] + 1, parts, notes or {})
        fs, folder, _ = self._manifests()
        fs.create_dir(folder, recursive=True)
        waiting = f"{folder}/{uuid.uuid4().hex}.waiting"
        with fs.open_output_stream(waiting) as f:
            f.write(json.dumps({"parts": version.parts, "notes": version.notes}).encode())
        fs.move(waiting, f"{folder}/{version.number:010d}.json")
        return version

    def restore(self, number: int) -> Version:
        """Make an earlier version current again, as a new version with the same data."""
        old = self.version(number)
        return self.publish(old.parts, old.notes | {"restored": number})
