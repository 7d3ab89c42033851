"""A set of feeds: their raw history, the chosen snapshot loads and the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_spark.contracts import TABLES
from transit_spark.operators import snapshot as snap
from transit_spark.operators.conform import CONFORMERS
from transit_spark.sources.tables import read_all_raw


class MissingTableError(RuntimeError):
    """A feed has no batch at all for a table that a job needs."""


class Feed:
    """Raw history of any number of feeds, with lazily built typed snapshot tables.

    The batch choice (one small row per feed and table) is computed once and
    kept on the driver; snapshot reads then filter the raw tables by literal
    lineage values, which reach the Parquet scan as pushed filters and prune
    ``_category``/``_batch_id`` partitions of a partitioned history.
    """

    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], categories: list[str] | None = None):
        self.spark = spark
        if categories is not None:
            raw = {t: df.where(F.col("_category").isin(list(categories))) for t, df in raw.items()}
        self.raw = raw
        self.categories = categories
        self._choices: dict[str, list] = {}
        self._typed: dict[str, DataFrame] = {}

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str, categories: list[str] | None = None) -> "Feed":
        return cls(spark, read_all_raw(spark, root), categories)

    def batch_choices(self) -> DataFrame:
        """The ``latest_batch`` relation of this history."""
        return snap.latest_batch(self.raw)

    def table_choices(self, table: str) -> list[tuple[str, str, int, int]]:
        """Chosen load per feed for one table: (feed, batch id, load instant in micros, rows).

        Only the per-load counts of that table reach the driver (a few rows per
        feed and batch), and the choice is made there.
        """
        if table not in self._choices:
            rows = (snap.loads(self.raw[table])
                    .select("_category", "_batch_id", F.unix_micros("_loaded_at").alias("micros"), "n_rows")
                    .collect())
            best: dict[str, tuple] = {}
            for cat, batch, micros, n in rows:
                key = (batch, micros)
                if cat not in best or key > (best[cat][1], best[cat][2]):
                    best[cat] = (cat, batch, micros, n)
            self._choices[table] = sorted(best.values())
        return self._choices[table]

    def feeds(self, tables=TABLES) -> list[str]:
        return sorted({r[0] for t in tables for r in self.table_choices(t)})

    def missing_tables(self, tables=TABLES) -> list[tuple[str, str]]:
        all_feeds = {*self.feeds(), *(self.categories or [])}
        return sorted((cat, t) for t in tables for cat in all_feeds
                      if cat not in {r[0] for r in self.table_choices(t)})

    def require(self, tables=TABLES) -> None:
        missing = self.missing_tables(tables)
        if missing:
            listed = ", ".join(f"{cat}/{table}" for cat, table in missing)
            raise MissingTableError(f"no batch was ever loaded for: {listed}")

    def snapshot(self, table: str) -> DataFrame:
        """Raw rows of the chosen load of ``table`` for every feed that has one."""
        chosen = [(cat, batch, micros) for cat, batch, micros, _ in self.table_choices(table)]
        choice_df = None
        if len(chosen) > snap.LITERAL_FILTER_LIMIT:
            choice_df = (self.batch_choices().where(F.col("table_name") == table)
                         .where(F.col("_batch_id").isNotNull()))
        return snap.select_loads(self.raw[table], chosen, choice_df)

    def typed(self, table: str) -> DataFrame:
        if table not in self._typed:
            self._typed[table] = CONFORMERS[table](self.snapshot(table))
        return self._typed[table]

    # Typed tables under their serving names.
    @property
    def dim_agency(self) -> DataFrame:
        return self.typed("agency")

    @property
    def dim_routes(self) -> DataFrame:
        return self.typed("routes")

    @property
    def dim_stops(self) -> DataFrame:
        return self.typed("stops")

    @property
    def dim_calendar(self) -> DataFrame:
        return self.typed("calendar")

    @property
    def dim_trips(self) -> DataFrame:
        return self.typed("trips")

    @property
    def fact_stop_times(self) -> DataFrame:
        return self.typed("stop_times")

    @property
    def fact_frequencies(self) -> DataFrame:
        return self.typed("frequencies")

    @property
    def dim_shapes(self) -> DataFrame:
        return self.typed("shapes")
