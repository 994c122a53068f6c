"""The star load: stage, cleanse, build five dimensions and the fact from one set of lines.

:class:`StarBuild` computes each table on first use and writes it once, under its own name, into
the place it is given (a build of the warehouse) or into scratch storage. Later tables and every
report read those files instead of staging, removing replays or looking up keys again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import contracts as C
from starmart.operators import dimensions as D
from starmart.operators.cleanse import Cleansed, removed_replays, without_replays
from starmart.operators.conform import conform, replaced_values
from starmart.operators.fact import fact_rejects, fact_rows, resolve_keys
from starmart.operators.joins import lookup, sent_if_few
from starmart.operators.keys import assign_keys, extend_keys
from starmart.operators.returns import match_returns
from starmart.operators.staging import Staged, stage_orders
from starmart.session import scratch_path
from starmart.sources import storage as IO


@dataclass
class Star:
    """The six star tables."""

    shipping_dim: DataFrame
    customer_dim: DataFrame
    geo_dim: DataFrame
    product_dim: DataFrame
    calendar_dim: DataFrame
    sales_fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in C.STAR_TABLES}


class StarBuild:
    """Every table of one star load from staged or delivered order lines.

    ``place`` maps a layer and a table name to the folder that the table is written to.
    ``known`` maps dimensions to registers of members and keys (``registers`` of an earlier
    build); members found there keep their keys.
    """

    def __init__(self, lines: DataFrame | None = None, staged_lines: DataFrame | None = None,
                 place: Callable[[str, str], str] | None = None, known: dict[str, DataFrame] | None = None):
        if (lines is None) == (staged_lines is None):
            raise ValueError("give either delivered lines or staged lines")
        self._lines = lines
        self._staged_lines = staged_lines
        self._spark = (lines if lines is not None else staged_lines).sparkSession
        self._place = place or (lambda layer, table: scratch_path(self._spark, table))
        self._known = known or {}
        self._paths: dict[tuple[str, str], str] = {}
        self.build_id: str | None = None
        # All members ever known and their keys, for each keyed dimension built so far.
        self.registers: dict[str, DataFrame] = {}

    def path(self, layer: str, table: str) -> str:
        """Where a written table of this build lies."""
        return self._paths[layer, table]

    def _new_path(self, layer: str, table: str) -> str:
        self._paths[layer, table] = self._place(layer, table)
        return self._paths[layer, table]

    def _written(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        return IO.written(df, self._new_path(layer, table))

    @cached_property
    def staging(self) -> Staged:
        """``stg.orders`` and its quarantine."""
        if self._lines is None:
            raise ValueError("this build started from staged lines")
        staged = stage_orders(self._lines)
        return Staged(*IO.side_by_side(lambda: self._written("stg", "orders", staged.rows),
                                       lambda: self._written("stg", "orders_quarantine", staged.quarantine)))

    @cached_property
    def staged(self) -> DataFrame:
        """Lines of ``stg.orders`` (before replay removal)."""
        if self._staged_lines is None:
            return self.staging.rows
        return self._written("stg", "orders", self._staged_lines)

    @cached_property
    def removed(self) -> DataFrame:
        """Replayed lines with the line that stays in place of each."""
        return self._written("stg", "removed_lines", removed_replays(self.staged))

    @cached_property
    def clean(self) -> DataFrame:
        """Staged lines without replays, the input of all star tables."""
        return self._written("stg", "clean_lines", without_replays(self.staged, self.removed))

    @property
    def cleansed(self) -> Cleansed:
        return Cleansed(self.clean, self.removed)

    @cached_property
    def conformed(self) -> DataFrame:
        """Clean lines in agreed spellings, beside a table of the values that were replaced."""
        replaced = self._written("stg", "replaced_values", replaced_values(self.clean))
        return self._written("stg", "conformed_lines", conform(self.clean, replaced))

    def _dimension(self, name: str) -> DataFrame:
        """The members of the clean lines with their keys, in files sorted for lookups."""
        members, natural, key = D.KEYED[name]
        table = members(self.clean)
        if name in self._known:
            self.registers[name] = self._written("keys", name, extend_keys(table, natural, key, self._known[name]))
            table = lookup(table, self.registers[name], [(c, c) for c in natural], [key], null_safe=("postal_code",))
        else:
            table = assign_keys(table, natural, key).table
        path = self._new_path("dw", name)
        IO.write_dimension(table.select(*C.STAR_SCHEMAS[name].names), path, name)
        dimension = self._spark.read.schema(C.STAR_SCHEMAS[name]).parquet(path)
        self.registers.setdefault(name, dimension)
        return dimension

    @cached_property
    def shipping_dim(self) -> DataFrame:
        return self._dimension("shipping_dim")

    @cached_property
    def customer_dim(self) -> DataFrame:
        return self._dimension("customer_dim")

    @cached_property
    def geo_dim(self) -> DataFrame:
        return self._dimension("geo_dim")

    @cached_property
    def product_dim(self) -> DataFrame:
        return self._dimension("product_dim")

    @cached_property
    def customer_segment_dim(self) -> DataFrame:
        """``customer_dim`` with the segment of the same latest line; same ``cust_id`` values."""
        seg = D.customer_members(self.clean, with_segment=True).select("customer_id", "segment")
        return (self.customer_dim.join(seg, "customer_id")
                .select("cust_id", "customer_id", "customer_name", "segment"))

    @cached_property
    def calendar_dim(self) -> DataFrame:
        return self._written("dw", "calendar_dim", D.build_calendar_dim(self.clean).coalesce(1))

    def _resolved(self, lines: DataFrame) -> DataFrame:
        return resolve_keys(lines, self.shipping_dim, self.geo_dim, self.customer_dim, self.product_dim)

    @cached_property
    def sales_fact(self) -> DataFrame:
        """One row per clean line whose members were found, laid out for reads by order date."""
        self.clean
        IO.side_by_side(*[lambda name=name: getattr(self, name) for name in D.KEYED])
        path = self._new_path("dw", "sales_fact")
        IO.write_clustered_fact(fact_rows(self._resolved(self.clean)), path)
        return IO.read_fact(self._spark, path)

    @cached_property
    def keyed_fact(self) -> DataFrame:
        """The rows of the sales fact once more, laid out for reads by any dimension key."""
        path = self._new_path("dw", "sales_fact_by_key")
        IO.write_keyed_fact(self.sales_fact, path)
        return IO.read_fact(self._spark, path)

    def returned_lines(self, notices: DataFrame) -> Staged:
        """Fact lines of returned orders, written beside the fact, and the notices that name no order.

        Each call loads the notices anew, into folders of their own.
        """
        load = uuid.uuid4().hex
        returned, unknown = match_returns(self.sales_fact, notices)
        return Staged(IO.written(returned, f"{self._place('dw', 'returned_lines')}/load={load}"),
                      IO.written(unknown, f"{self._place('stg', 'returns_without_order')}/load={load}"))

    @cached_property
    def rejects(self) -> DataFrame:
        """Clean lines that did not reach the fact, with the keys that were not found.

        Only these lines, hardly ever any, have their keys looked up once more.
        """
        loaded = self.sales_fact.select(F.col("sales_id").alias("row_id"))
        left = IO.stored(self.clean.select("row_id").join(loaded, "row_id", "left_anti"), "lines-left")
        lines = self.clean.join(sent_if_few(left), "row_id", "left_semi")
        return self._written("stg", "fact_rejects", fact_rejects(self._resolved(lines)))

    @cached_property
    def star(self) -> Star:
        self.clean
        IO.side_by_side(lambda: self.sales_fact, lambda: self.calendar_dim)
        return Star(**{name: getattr(self, name) for name in C.STAR_TABLES})
