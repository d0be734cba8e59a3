"""Cached job outputs that downstream jobs can reuse instead of recomputing them from raw input."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caderneta import __version__
from caderneta.sources.inventory import input_fingerprint
from caderneta.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CachedTable:
    """A stored table whose contents depend only on its `inputs` tables, the code version and `setting`."""

    name: str
    inputs: tuple[str, ...]
    setting: str = ""

    def tag(
        self, spark: SparkSession, data_dir: str, cache_dir: str | None
    ) -> str | None:
        """Return the commit tag used as the cache key. Without `cache_dir`, skip the file listing and return None."""
        return (
            f"{__version__}/{self.setting}/{input_fingerprint(spark, data_dir, *self.inputs)}"
            if cache_dir
            else None
        )

    def stored_or(
        self,
        spark: SparkSession,
        data_dir: str,
        cache_dir: str | None,
        build: Callable[[], DataFrame],
    ) -> DataFrame:
        """Read the table from `cache_dir` if it is up to date; otherwise return the result of `build`."""
        if not cache_dir:
            return build()
        store = Store(spark, cache_dir)
        if store.is_done(self.name, self.tag(spark, data_dir, cache_dir)):
            return store.read(self.name)
        log.info(
            "%s holds no current '%s'; computing it from the input",
            cache_dir,
            self.name,
        )
        return build()
