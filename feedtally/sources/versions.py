"""Folders whose content changes as a whole, or not at all.

Every change writes a complete new version beside the others, under a name that
readers ignore, and then gives it the next version number by one rename.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from feedtally.sources import storage

VERSION = "version="


class Versions:
    """The numbered versions below ``folder``, none at first."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def current(self) -> int:
        """The number of the current version; 0 before the first."""
        found = [int(n.removeprefix(VERSION)) for n in storage.names(self.spark, self.folder) if n.startswith(VERSION)]
        return max(found, default=0)

    def part(self, version: int, name: str) -> str:
        """Where ``version`` keeps its part ``name``."""
        return f"{self.folder}/{VERSION}{version}/{name}"

    def publish(self, version: int, write: Callable[[str], None]) -> bool:
        """Makes what ``write`` puts into the folder it gets the successor of ``version``.

        False, with nothing changed, if someone else has published one since.
        """
        draft = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        try:
            write(draft)
            if storage.move_to_new(self.spark, draft, f"{self.folder}/{VERSION}{version + 1}"):
                return True
        except BaseException:
            storage.remove(self.spark, draft)
            raise
        storage.remove(self.spark, draft)
        return False
