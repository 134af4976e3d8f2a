"""Numbered versions of an output. A version is committed once its manifest exists."""

import json
import logging

from pyspark.sql import SparkSession

from stallbook.sources import files

_MANIFEST = "_manifest.json"
_LATEST_VERSION_HINT = "_latest"
_VERSION_GLOB = "v" + "[0-9]" * 8

_log = logging.getLogger(__name__)


class Versions:
    """The version directories under ``root``. A version without a manifest is uncommitted."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def current(self) -> dict | None:
        """Return the manifest of the latest committed version, or None if there is none."""
        paths = (
            f"{self.root}/{_version_folder_name(n)}/{_MANIFEST}"
            for n in range(self._last_number(), 0, -1)
        )
        path = next((path for path in paths if files.exists(self.spark, path)), None)
        return json.loads(files.read_text(self.spark, path)) if path else None

    def require_current(self) -> dict:
        """Return the manifest of the latest committed version, or raise FileNotFoundError."""
        manifest = self.current()
        if manifest is None:
            raise FileNotFoundError(f"nothing has been stored at {self.root}")
        return manifest

    def names(self) -> list[str]:
        """List all version names in order, including uncommitted ones."""
        return files.names(self.spark, f"{self.root}/{_VERSION_GLOB}")

    def next_name(self) -> str:
        """Return the version name that follows all existing ones, committed or not."""
        return _version_folder_name(self._last_number() + 1)

    def publish(self, version: str, **entries) -> None:
        """Commit ``version`` by writing its manifest."""
        manifest = json.dumps({"version": version, **entries})
        files.write_text_atomically(
            self.spark, f"{self.root}/{version}/{_MANIFEST}", manifest
        )
        files.write_text(self.spark, f"{self.root}/{_LATEST_VERSION_HINT}", version)
        _log.info("stored %s/%s", self.root, version)

    def _last_number(self) -> int:
        """Find the highest version number, starting at the hint to avoid a full history scan."""
        hint = files.read_text_if_intact(
            self.spark, f"{self.root}/{_LATEST_VERSION_HINT}"
        )
        if not hint or not files.exists(self.spark, f"{self.root}/{hint}"):
            hint = max(self.names(), default=_version_folder_name(0))
        number = int(hint[1:])
        while files.exists(
            self.spark, f"{self.root}/{_version_folder_name(number + 1)}"
        ):
            number += 1
        return number


def _version_folder_name(number: int) -> str:
    return f"v{number:08d}"
