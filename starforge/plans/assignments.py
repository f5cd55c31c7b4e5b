"""The assignments warehouse: both landing feeds to an audited star schema.

:class:`AssignmentsWarehouse` wires the operators into the load. Every step is
a lazy DataFrame; nothing runs until a result is written or collected. Keys
are deterministic functions of the data, so a step that several branches of a
plan read is numbered identically in each branch.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import cleansing, dimensions, facts, mart
from starforge.operators.conform import stage_feeds
from starforge.operators.quality import error_table
from starforge.sources.landing import FEED_A, FEED_B, read_landing, read_table
from starforge.session import apply_job_conf, new_run_dir
from starforge.sources.tables import write_table

LANDING = "openbo_landing"
INTEGRATION = "openbo_integration"
DWH = "openbo_dwh"

#: Members from which a dimension is looked up by shuffle: keys and names of that many take more than 10 MB.
LARGE_DIMENSION = 500_000

class _LazyTables(dict):
    """Tables built on first access by name, then kept."""

    def __init__(self, builders: dict):
        super().__init__()
        self._builders = builders

    def __missing__(self, name: str) -> DataFrame:
        value = self._builders[name]()
        self[name] = value
        return value

    def items(self):
        return [(name, self[name]) for name in self._builders]

    def values(self):
        return [self[name] for name in self._builders]

    def keys(self):
        return list(self._builders)

    def __iter__(self):
        return iter(self._builders)

    def __len__(self):
        return len(self._builders)


def read_delivery(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Both feeds in ``root`` and the alias list."""
    return read_landing(spark, root, FEED_A), read_landing(spark, root, FEED_B), read_table(spark, root, "manager_aliases")


class AssignmentsWarehouse:
    """Steps of one load run over two landing feeds and an alias list.

    With ``store`` (a fresh folder for this run), the two steps that nearly
    every later step reads, the staged feeds and the integration fact, are
    written there as Parquet once and read back; this cuts the lineage and
    gives the optimizer real sizes. Dimensions are cheap aggregations of the
    stored staged rows and their keys are deterministic, so recomputing one
    yields exactly the keys the stored fact carries. Without ``store`` every
    step stays a lazy plan. Members found in ``earlier``, the dimensions of a
    previous load by table name, keep the keys they have there.
    """

    def __init__(self, spark: SparkSession, feed_a: DataFrame, feed_b: DataFrame, aliases: DataFrame,
                 load_ts: dt.datetime | None = None,
                 config: cleansing.CleansingConfig = cleansing.CleansingConfig(),
                 store: str | None = None, stored_steps: tuple[str, ...] = ("staged", "fact"),
                 writer=None, earlier: dict[str, DataFrame] | None = None):
        apply_job_conf(spark)
        self.spark = spark
        self.feed_a = feed_a
        self.feed_b = feed_b
        self.aliases = aliases
        self.load_ts = load_ts or dt.datetime.now(dt.timezone.utc)
        self.config = config
        self.store = store.rstrip("/") if store else None
        self.stored_steps = stored_steps
        self.writer = writer
        self.earlier = earlier or {}

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a step and read it back: through ``writer`` when given, else to
        this run's folder when the step is one of ``stored_steps``."""
        if self.writer is not None and name in self.stored_steps:
            return self.writer(name, df)
        if self.store is None or name not in self.stored_steps:
            return df
        return write_table(df, f"{self.store}/{name}")

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str, **kwargs) -> "AssignmentsWarehouse":
        """Read both feeds (refusing a feed whose schema does not match) and the alias list."""
        return cls(spark, *read_delivery(spark, root), **kwargs)

    # audit -----------------------------------------------------------------
    @cached_property
    def errors_a(self) -> DataFrame:
        return error_table(self.feed_a, FEED_A)

    @cached_property
    def errors_b(self) -> DataFrame:
        return error_table(self.feed_b, FEED_B)

    # staging ---------------------------------------------------------------
    @cached_property
    def staged(self) -> DataFrame:
        return self.keep("staged", stage_feeds([(self.feed_a, FEED_A), (self.feed_b, FEED_B)], self.load_ts))

    @cached_property
    def staged_values(self) -> DataFrame:
        """The staged rows for steps that do not need row ids: the stored ones, or a plan that numbers nothing."""
        if self.writer is not None or self.store is not None:
            return self.staged
        return stage_feeds([(self.feed_a, FEED_A), (self.feed_b, FEED_B)], self.load_ts, row_ids=False)

    # dimensions ------------------------------------------------------------
    @cached_property
    def manager_cleansing(self) -> DataFrame:
        return cleansing.manager_cleansing(self.staged_values, self.aliases, self.config)

    @cached_property
    def manager_mapping(self) -> DataFrame:
        return self.keep("manager_mapping", cleansing.manager_mapping(self.manager_cleansing))

    @cached_property
    def dims(self) -> dict:
        builders = {
            "dim_act": lambda: dimensions.dim_act(self.staged_values),
            "dim_classification": lambda: dimensions.dim_classification(self.staged_values),
            "dim_unit": lambda: dimensions.dim_unit(self.staged_values),
            "dim_contractor": lambda: dimensions.dim_contractor(self.staged_values),
            "dim_manager": lambda: dimensions.dim_manager(self.manager_cleansing),
            "dim_start_date": lambda: dimensions.dim_start_date(self.staged_values),
            "dim_end_date": lambda: dimensions.dim_end_date(self.staged_values),
        }

        def built(name: str) -> DataFrame:
            dim = builders[name]()
            if name in self.earlier:
                dim = dimensions.keep_keys(dim, self.earlier[name], dimensions.NATURAL_KEYS[name], mart.DIMENSION_KEYS[name][1])
            return self.keep(name, dim)

        return _LazyTables({name: (lambda n=name: built(n)) for name in builders})

    # fact and mart ---------------------------------------------------------
    @cached_property
    def fact(self) -> DataFrame:
        return self.keep("fact", facts.integration_fact(self.staged, self.dims, lambda: self.manager_mapping, large=self.large_lookups()))

    def large_lookups(self) -> list[str] | None:
        """Keys whose dimensions are too large to send to every task; None unless all are stored, so that counting costs nothing."""
        if not {"staged", *(name for name, *_ in facts.LOOKUPS.values())} <= set(self.stored_steps) or not (self.writer or self.store):
            return None
        return [key for key, (name, *_) in facts.LOOKUPS.items()
                if (self.manager_mapping if key == "manager_key" else self.dims[name]).count() > LARGE_DIMENSION]

    def fact_with(self, *keys: str) -> DataFrame:
        """The fact without row ids and with these dimension keys only; nothing else is looked up or stored."""
        return facts.integration_fact(self.staged_values, self.dims, lambda: self.manager_mapping, lookups=keys).drop("row_id")

    @cached_property
    def mart_fact(self) -> DataFrame:
        return mart.publish_fact(self.fact)

    @cached_property
    def mart_dims(self) -> dict:
        return mart.prune_all(self.dims, self.mart_fact)


def warehouse(spark: SparkSession, root: str, lazy: bool = False, **kwargs) -> AssignmentsWarehouse:
    """The load over the landing tables in ``root``.

    By default the staged feeds and the fact are written to a fresh run folder,
    for jobs that check or publish the whole load and read them many times.
    ``lazy`` keeps every step a plan, for jobs that need a part of it.
    """
    if not lazy:
        kwargs.setdefault("store", new_run_dir(spark, "load"))
    return AssignmentsWarehouse.from_dir(spark, root, **kwargs)


def landing_amounts(wh: AssignmentsWarehouse) -> list[tuple[DataFrame, str]]:
    """(landing feed with only its amount column, source label) for both feeds."""
    return [(wh.feed_a.select(F.col(FEED_A.amount).alias("amount_text")), FEED_A.source_system),
            (wh.feed_b.select(F.col(FEED_B.amount).alias("amount_text")), FEED_B.source_system)]
