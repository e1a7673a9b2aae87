"""Catalogue of streaming jobs and their input sources.

Incoming Parquet files land in ``<landing_dir>/<table>`` and CSV files in ``<landing_dir>/exports``.
Static tables are read from ``input_dir``. The monitors stream from the table that ``clean_orders``
writes to the same store.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from doorstep.operators.model_inputs import History
from doorstep.operators.scoring import load_median_model, load_models
from doorstep.plans.eta.jobs import get_or_create_bands
from doorstep.plans.published import load_stored_history
from doorstep.sources import folders
from doorstep.sources.inputs import file_stream_reader, read_input
from doorstep.sources.schemas import get_schema_ddl
from doorstep.sources.store import Store
from doorstep.sources.text_files import scan_lines
from doorstep.streaming import dispatch, ingestion, monitors
from doorstep.streaming.job import StreamJob

STREAM_NAMES = (
    "order_files",
    "clean_orders",
    "zone_demand",
    "courier_history",
    "eta_coverage",
    "open_order_eta",
    "round_dispatch",
)


@dataclass(frozen=True)
class Streams:
    """Builds streaming jobs without starting them, with one method per name in :data:`STREAM_NAMES`."""

    store: Store
    input_dir: str
    landing_dir: str
    files_per_batch: int | None = None

    def order_files(self) -> StreamJob:
        """Parse CSV files into typed order rows, or export lines if the CSV directory is missing."""
        spark = self.store.spark
        exports_dir = f"{self.landing_dir}/exports"
        if folders.exists(spark, exports_dir):
            raw_lines = scan_lines(
                file_stream_reader(spark, self.files_per_batch), exports_dir
            )
            return ingestion.csv_files(raw_lines, self.store)
        return ingestion.order_files(self._arriving("export_lines"), self.store)

    def clean_orders(self) -> StreamJob:
        """Clean and deduplicate raw orders."""
        raw_orders = self._arriving("raw_deliveries")
        return ingestion.clean_orders(
            raw_orders, self._static("city_labels"), self.store
        )

    def zone_demand(self) -> StreamJob:
        """Count clean orders per zone and 15-minute window."""
        return monitors.zone_demand(self._clean(), self.store)

    def courier_history(self) -> StreamJob:
        """Track each courier's mean delivery time and latest load from clean orders."""
        return monitors.courier_history(self._clean(), self.store)

    def eta_coverage(self) -> StreamJob:
        """Track the daily coverage of the empirical bands on clean orders."""
        bands = get_or_create_bands(self.store, self.input_dir)
        return monitors.eta_coverage(self._clean(), bands, self.store)

    def open_order_eta(self) -> StreamJob:
        """Predict delivery-time bands for open orders."""
        return dispatch.open_order_eta(
            self._arriving("open_orders"),
            self._static("city_labels"),
            load_models(self._static("eta_trees")),
            self._history(),
            self.store,
        )

    def round_dispatch(self) -> StreamJob:
        """Build dispatch plans from open orders and courier reports."""
        return dispatch.round_dispatch(
            self._arriving("open_orders"),
            self._arriving("courier_reports"),
            self._static("city_labels"),
            load_median_model(self._static("eta_trees")),
            self._history(),
            self.store,
        )

    def _arriving(self, table: str) -> DataFrame:
        reader = file_stream_reader(self.store.spark, self.files_per_batch)
        return reader.schema(get_schema_ddl(table)).parquet(
            f"{self.landing_dir}/{table}"
        )

    def _static(self, table: str) -> DataFrame:
        return read_input(self.store.spark, self.input_dir, table)

    def _clean(self) -> DataFrame:
        return ingestion.clean_table(self.store).read_stream()

    def _history(self) -> History:
        return load_stored_history(self.store, self.input_dir)
