"""Cache the published contracts in executor memory for a dashboard that runs many small queries.

Panel latency is dominated by planning and scheduling rather than data processing. The table is therefore read in a
dedicated session that disables adaptive query execution and derives its shuffle partition count from the row count.
The caller's session settings are unchanged. Cached blocks lost with an executor are reloaded from the published files.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from outlay.plans.panels import PANEL_INPUTS
from outlay.plans.published import read_current_release, get_current_release_name

CONTRACTS_PER_SHUFFLE_PARTITION = 1_000_000

_INTERACTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def _create_interactive_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    runtime_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (runtime_overrides | _INTERACTIVE_SETTINGS).items():
        session.conf.set(key, value)
    return session


def _load_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    session = _create_interactive_session(spark)
    contracts_df = (
        read_current_release(session, data_dir).select(*PANEL_INPUTS).persist()
    )
    session.conf.set(
        "spark.sql.shuffle.partitions",
        contracts_df.count() // CONTRACTS_PER_SHUFFLE_PARTITION + 1,
    )
    return contracts_df


class LiveContracts:
    """Thread-safe cache of the current release's panel input columns, held in memory until :meth:`close`."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark, self._data_dir = spark, data_dir
        self._release: str | None = None
        self._contracts: DataFrame | None = None
        self._switching = threading.RLock()

    def current(self) -> DataFrame:
        """Return the cached contracts, reloading them if the release has changed. Raises if nothing is published."""
        with self._switching:
            release = get_current_release_name(self._spark, self._data_dir)
            if release != self._release:
                self.close()
                self._contracts, self._release = (
                    _load_contracts(self._spark, self._data_dir),
                    release,
                )
            return self._contracts

    def close(self) -> None:
        """Unpersist the cached contracts. In-flight queries fall back to reading the files."""
        with self._switching:
            if self._contracts is not None:
                self._contracts.unpersist()
            self._contracts = self._release = None
