"""The layered tables of one source folder, materialised once per session.

Silver vehicles, the registration fact, the station current state, Silver
stations and the station dimension are written once under the session's
checkpoint folder and then read by every Gold job, as the pipeline's derived
tables are. Each write also cuts the lineage of what follows.
"""

from __future__ import annotations

import logging
import os
import threading

from pyspark.sql import DataFrame, SparkSession

from ampline.operators import quality, stations, vehicles
from ampline.session import fresh_folder, lasting_folder, shuffles_for
from ampline.sources.sinks import materialize
from ampline.sources.tables import read_table, table_path

LOG = logging.getLogger(__name__)


class Lakehouse:
    """Input tables of ``source`` plus the derived tables built from them."""

    def __init__(self, spark: SparkSession, source: str, work: str | None = None):
        self.spark = spark
        self.source = source
        self.work = work or fresh_folder(spark, "lakehouse")
        self._built: dict[str, tuple[DataFrame, int | None]] = {}
        self._lock = threading.RLock()
        self.dimension_published: bool | None = None
        self.inputs: tuple = ()

    # -- inputs
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source, name)

    def path(self, *parts: str) -> str:
        return os.path.join(self.work, *parts)

    def lasting(self, *parts: str) -> str:
        """Path of a table that later sessions go on with: audit logs, queues, loads and exports."""
        return lasting_folder(self.spark, self.source, os.path.join(*parts))

    def input_bytes(self, name: str) -> int:
        """Size of an input table's files; 0 if it is not known."""
        return sum(size for found, _, size, _ in self.inputs if found == table_path("", name))

    def _once(self, name: str, build) -> tuple[DataFrame, int | None]:
        with self._lock:
            if name not in self._built:
                self._built[name] = materialize(build(), self.path(name))
            return self._built[name]

    # -- Silver and Gold vehicles
    def silver_vehicles(self) -> DataFrame:
        with self._lock, shuffles_for(self.spark, self.input_bytes("ev_raw_records")):
            return self._once("clean_ev_population", lambda: vehicles.clean_vehicles(self.table("ev_raw_records")))[0]

    def fact(self) -> DataFrame:
        return self._once("fact_ev_registrations", lambda: vehicles.fact_registrations(self.silver_vehicles()))[0]

    # -- stations
    def station_state(self) -> DataFrame:
        return self._once("pg_charging_stations", lambda: stations.apply_changes(self.table("station_changes")))[0]

    def silver_stations(self) -> DataFrame:
        return self._once("pg_clean_charging_stations", lambda: stations.clean_stations(self.station_state()))[0]

    def silver_station_rows(self) -> int:
        self.silver_stations()
        return self._built["pg_clean_charging_stations"][1] or 0

    def assertions(self) -> DataFrame:
        return quality.station_assertions(self.silver_stations())

    def dimension(self) -> DataFrame:
        """The station dimension, published only when every Silver assertion passes.

        When an assertion fails the dimension is not written and the failure
        is logged as an error; the rows derived from Silver are still returned
        so that Gold jobs of the same run see the stations they describe.
        """
        with self._lock:
            if "dim_charging_stations" in self._built:
                return self._built["dim_charging_stations"][0]
            summary = quality.assertion_summary(self.assertions()).first()
            if summary["should_error"]:
                self.dimension_published = False
                LOG.error("%s Silver station assertion(s) failed; dimension not published", summary["failures"])
                rows = stations.dim_stations(self.silver_stations())
                self._built["dim_charging_stations"] = (rows, self.silver_station_rows())
                return rows
            self.dimension_published = True
            return self._once("dim_charging_stations", lambda: stations.dim_stations(self.silver_stations()))[0]

    def dimension_rows(self) -> int:
        self.dimension()
        return self._built["dim_charging_stations"][1] or 0


_OPEN: dict[tuple[str, str], Lakehouse] = {}
_OPEN_LOCK = threading.Lock()


def _key(spark: SparkSession, source: str) -> tuple[str, str]:
    return (spark.conf.get("spark.app.id", None) or str(id(spark)), os.path.abspath(source))


def _input_state(spark: SparkSession, source: str) -> tuple:
    """Name, size and latest change of every input table, from the file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for entry in fs.listStatus(path):
        held = fs.getContentSummary(entry.getPath())
        found.append((entry.getPath().getName(), entry.getModificationTime(), held.getLength(), held.getFileCount()))
    return tuple(sorted(found))


def lakehouse(spark: SparkSession, source: str) -> Lakehouse:
    """The session's lakehouse for ``source``, created on first use and anew when an input table has changed."""
    key, inputs = _key(spark, source), _input_state(spark, source)
    with _OPEN_LOCK:
        if key not in _OPEN or _OPEN[key].inputs != inputs:
            _OPEN[key] = Lakehouse(spark, source)
            _OPEN[key].inputs = inputs
        return _OPEN[key]


def rebuild(spark: SparkSession, source: str) -> Lakehouse:
    """A new lakehouse for ``source`` (fresh folder), made the session's current one."""
    key = _key(spark, source)
    with _OPEN_LOCK:
        _OPEN[key] = Lakehouse(spark, source)
        _OPEN[key].inputs = _input_state(spark, source)
        return _OPEN[key]
