"""Count prior crashes near a location with an exact spatiotemporal range query.

Crashes are aggregated by position and day, and a k-d tree partitions these entries into cells with equal counts.
Each query is replicated to the cells that its search circle intersects and gets a partial count from each. Within a
cell, nodes fully inside the circle are counted from prefix sums and only nodes on its boundary are searched further,
so a crash hotspot never expands into all pairs of crashes.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_date
from pyspark.sql.types import IntegerType, StructType

from kerbline.functions.projections import (
    METRES_PER_DEGREE_LATITUDE,
    METRES_PER_DEGREE_LONGITUDE,
)
from kerbline.functions.severity import is_serious
from kerbline.operators.partitioning import (
    Tree,
    find_cells_in_range,
    build_kd_tree,
    sample_for_cells,
    search_cells,
)
from kerbline.operators.skew import join_skewed
from kerbline.sources.scratch import materialize_with_count

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES_PER_CELL = 32_768

# Nodes with at most this many entries are searched by brute force instead of being split further.
MAX_DIRECT_ENTRIES = 64

_SITE_DAY_KEY = ("longitude", "latitude", "day")
_COUNTS_SCHEMA = "longitude double, latitude double, day int, crashes bigint, serious bigint, days_since bigint"
_METRES_PER_DEGREE = np.array([METRES_PER_DEGREE_LONGITUDE, METRES_PER_DEGREE_LATITUDE])


def count_prior_nearby_crashes(
    crashes: DataFrame, radius_metres: float = 100.0, days: int = 365
) -> DataFrame:
    """For each serious crash, count the crashes within ``radius_metres`` that occurred 1 to ``days`` days earlier.

    ``crashes`` must be labelled and have dates and finite coordinates. Returns only the serious crashes, with
    ``earlier_crashes``, ``earlier_serious`` and ``days_since_last`` added.
    """
    dated_df = crashes.withColumn("day", unix_date("crash_date"))
    entries_df, entry_count = materialize_with_count(
        dated_df.groupBy(*_SITE_DAY_KEY).agg(
            F.count("*").alias("crashes"), count_if(is_serious()).alias("serious")
        )
    )
    tree = build_kd_tree(
        _positions_in_centimetres(
            sample_for_cells(entries_df, entry_count, ENTRIES_PER_CELL)
        )
    )
    # Pad the radius by 2 cm to cover the rounding error of the tree's integer coordinates.
    queries_df = _explode_to_cells_in_range(
        entries_df.filter(col("serious") > 0).select(*_SITE_DAY_KEY),
        tree,
        radius_metres * 100 + 2,
    )
    counts_df = (
        search_cells(
            queries_df,
            _explode_to_cells_in_range(entries_df, tree, 0),
            ["cell"],
            entry_count,
            _RangeCounter(radius_metres, days).count,
            _COUNTS_SCHEMA,
        )
        .groupBy(*_SITE_DAY_KEY)
        .agg(
            F.sum("crashes").alias("earlier_crashes"),
            F.sum("serious").alias("earlier_serious"),
            F.min("days_since").cast("int").alias("days_since_last"),
        )
    )
    joined_df = join_skewed(
        dated_df.filter(is_serious()), counts_df, _SITE_DAY_KEY, "left"
    )
    return joined_df.fillna(0, ["earlier_crashes", "earlier_serious"]).drop("day")


def _columns(table: pa.Table | pa.RecordBatch, *names: str) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in names])


def _positions_in_centimetres(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.floor(
        _columns(table, "longitude", "latitude") * _METRES_PER_DEGREE * 100
    ).astype(np.int64)


def _explode_to_cells_in_range(
    df: DataFrame, tree: Tree, radius_centimetres: float
) -> DataFrame:
    """Replicate each row once per ``cell`` within ``radius_centimetres`` of its position."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, cells = find_cells_in_range(
                tree, _positions_in_centimetres(batch), radius_centimetres**2
            )
            yield batch.take(row_indices).append_column("cell", pa.array(cells))

    return df.mapInArrow(
        assign_cells, StructType([*df.schema]).add("cell", IntegerType())
    )


class _Part(NamedTuple):
    """A search node with its entries sorted by day; ``counts`` holds the total and serious crash counts."""

    places: np.ndarray
    days: np.ndarray
    counts: np.ndarray

    def halves(self) -> list["_Part"]:
        """Split the node at the midpoint of its longer axis. Requires at least two distinct positions."""
        axis_values = self.places[
            :, np.argmax(np.ptp(self.places, axis=0) * _METRES_PER_DEGREE)
        ]
        is_lower = axis_values - axis_values.min() <= axis_values.max() - axis_values
        return [
            _Part(self.places[mask], self.days[mask], self.counts[mask])
            for mask in (is_lower, ~is_lower)
        ]


class _RangeCounter(NamedTuple):
    """Evaluates range queries within one cell, using a fixed search radius and lookback window."""

    metres: float
    days: int

    def count(self, queries: pa.Table, entries: pa.Table) -> pa.Table:
        """Return the crash counts and the days since the latest crash for each query with at least one match."""
        entries = entries.sort_by("day")
        at = _columns(queries, "longitude", "latitude")
        query_days = queries["day"].to_numpy()
        totals = np.zeros((len(query_days), 2), np.int64)
        min_days_since = np.full(len(query_days), self.days, np.int64)
        positions = _columns(entries, "longitude", "latitude")
        counts = _columns(entries, "crashes", "serious")
        for query_ids, partial_counts, days_since in self._search(
            _Part(positions, entries["day"].to_numpy(), counts), at, query_days
        ):
            totals[query_ids] += partial_counts
            min_days_since[query_ids] = np.minimum(
                min_days_since[query_ids], days_since
            )
        results = {
            "crashes": totals[:, 0],
            "serious": totals[:, 1],
            "days_since": min_days_since,
        }
        return pa.table(
            {name: queries[name] for name in _SITE_DAY_KEY} | results
        ).filter(totals[:, 0] > 0)

    def _search(
        self, root: _Part, at: np.ndarray, query_days: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        stack = [(root, np.arange(len(query_days)))]
        while stack:
            part, query_ids = stack.pop()
            lower_gap = part.places.min(axis=0) - at[query_ids]
            upper_gap = at[query_ids] - part.places.max(axis=0)
            contains = self._covers(*np.maximum(abs(lower_gap), abs(upper_gap)).T)
            intersects = self._covers(*np.maximum(lower_gap, upper_gap).clip(min=0).T)
            full_ids, partial_ids = (
                query_ids[contains],
                query_ids[intersects & ~contains],
            )
            if len(full_ids):
                yield full_ids, *self._from_running_totals(part, query_days[full_ids])
            if len(partial_ids) and len(part.days) > MAX_DIRECT_ENTRIES:
                stack += [(child, partial_ids) for child in part.halves()]
            elif len(partial_ids):
                yield partial_ids, *self._entry_by_entry(
                    part, at[partial_ids], query_days[partial_ids]
                )

    def _covers(
        self, longitude_delta: np.ndarray, latitude_delta: np.ndarray
    ) -> np.ndarray:
        dx = longitude_delta * METRES_PER_DEGREE_LONGITUDE
        dy = latitude_delta * METRES_PER_DEGREE_LATITUDE
        return dx * dx + dy * dy <= self.metres**2

    def _from_running_totals(
        self, part: _Part, query_days: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        start = np.searchsorted(part.days, query_days - self.days)
        end = np.searchsorted(part.days, query_days)
        prefix_sums = np.vstack([(0, 0), part.counts.cumsum(axis=0)])
        return prefix_sums[end] - prefix_sums[start], np.where(
            end > start, query_days - part.days[end - 1], self.days
        )

    def _entry_by_entry(
        self, part: _Part, at: np.ndarray, query_days: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        days_since = query_days[:, None] - part.days
        in_radius = self._covers(
            at[:, :1] - part.places[:, 0], at[:, 1:] - part.places[:, 1]
        )
        matches = in_radius & (days_since >= 1) & (days_since <= self.days)
        return matches @ part.counts, np.where(matches, days_since, self.days).min(
            axis=1
        )
