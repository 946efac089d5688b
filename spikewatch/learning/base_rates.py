"""Model daily base rates as a product effect times an issue-type effect.

This is the Poisson maximum-likelihood fit over the series that have issues. Given the issue-type
factors, each product's optimal factor has a closed form: its total rate is split across its issue
types in proportion to their factors. Newton's method therefore only iterates on the issue-type log
factors, and products with the same set of types are aggregated into one row.

The type-by-type Hessian is never materialized. Each Newton step is solved by conjugate gradients,
with one pass over the type sets per iteration. A preconditioner built from each type's strongest
links keeps the iteration count low, even when types are weakly connected. As a result, only a few
values per model parameter are collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.functions.months import in_period
from spikewatch.operators.joins import lookup_join
from spikewatch.operators.scoring import drop_null_keys
from spikewatch.session import add_package_to_worker_path
from spikewatch.settings import SERIES_KEYS
from spikewatch.sources.scratch import materialize, scratch_tables

# The fit has converged once a step's relative change to every fitted rate is below this value.
TOLERANCE = 1e-4
# Each issue type uses under 500 bytes of driver memory, excluding its name.
MAX_TYPES = 10**6

_LINKS_PER_TYPE = 16
_STEPS_PER_UNKNOWN = 20
# A step changes a rate ratio by a factor of about e or more, so this many exceed a double's range.
_MAX_NEWTON_STEPS = 1500
# Only factor ratios are identifiable. This ridge term, scaled by each type's total, prevents drift.
_RIDGE = 1e-14

LinearMap = Callable[[np.ndarray], np.ndarray]


def fit_base_rates(
    daily_counts: DataFrame,
    start_date: date,
    end_date: date,
    max_types: int = MAX_TYPES,
) -> DataFrame:
    """Return the ``observed_rate`` and ``fitted_rate`` of each series with issues in a date range.

    The number of products is unbounded. More than ``max_types`` issue types raises ``ValueError``
    before their factors are collected; increase the limit if the driver has enough memory.
    """
    num_days = (end_date - start_date).days + 1
    rates = materialize(
        drop_null_keys(daily_counts, SERIES_KEYS)
        .filter(in_period("issue_date", start_date, end_date))
        .groupBy(*SERIES_KEYS)
        .agg(F.expr(f"sum(issue_count) / {num_days} AS observed_rate"))
        .filter("observed_rate > 0"),
        "observed-rates",
    )
    type_sets = (
        rates.groupBy("product")
        .agg(
            F.expr("sort_array(collect_list(issue_type)) AS types"),
            F.expr("sum(observed_rate) AS rate"),
        )
        .groupBy("types")
        .agg(F.expr("sum(rate) AS rate"))
    )
    agg_exprs = (
        F.expr("sum(observed_rate) AS target"),
        F.expr("count(*) AS row_count"),
    )
    type_totals = (
        rates.groupBy("issue_type").agg(*agg_exprs).limit(max_types + 1).toArrow()
    )
    if len(type_totals) > max_types:
        raise ValueError(
            f"there are more issue types than max_types allows: {max_types}"
        )
    with scratch_tables(daily_counts.sparkSession, "type-sets") as write_scratch:
        log_factors = _NewtonSolver(write_scratch(type_sets), type_totals).solve()

    fitted_types = daily_counts.sparkSession.createDataFrame(
        type_totals.append_column("log_factor", [log_factors])
    )
    factors = fitted_types.select("issue_type", "log_factor")
    product_window = Window.partitionBy("product")
    product_effect = F.sum("observed_rate").over(product_window) / F.sum("factor").over(
        product_window
    )
    return (
        lookup_join(rates, factors, ["issue_type"], "inner", key_counts=fitted_types)
        .withColumn(
            "factor",
            F.exp(F.col("log_factor") - F.max("log_factor").over(product_window)),
        )
        .select(
            *SERIES_KEYS,
            "observed_rate",
            (product_effect * F.col("factor")).alias("fitted_rate"),
        )
    )


class _TypeSetBatch(NamedTuple):
    """A flattened batch of type sets. All arrays except ``starts`` have one entry per (set, type)."""

    starts: np.ndarray
    owner: np.ndarray
    type: np.ndarray
    share: np.ndarray
    fitted: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, type_names: pa.Array, log_factors: np.ndarray
    ) -> _TypeSetBatch:
        set_ids = batch["types"].value_parent_indices().to_numpy()
        type_ids = pc.index_in(batch["types"].flatten(), type_names).to_numpy()
        starts = np.searchsorted(set_ids, np.arange(batch.num_rows))
        factors = np.exp(
            log_factors[type_ids]
            - np.maximum.reduceat(log_factors[type_ids], starts)[set_ids]
        )
        shares = factors / np.add.reduceat(factors, starts)[set_ids]
        return cls(
            starts,
            set_ids,
            type_ids,
            shares,
            batch["rate"].to_numpy()[set_ids] * shares,
        )

    def links(self) -> dict[str, np.ndarray]:
        """Return each type's fitted rate and the curvature linking it to its set's largest type (hub)."""
        hub = self._hubs()
        strength = self.fitted * (1 - self.share) * (hub != self.type)
        return {
            "type": self.type,
            "hub": hub,
            "fitted": self.fitted,
            "strength": strength,
        }

    def response(self, step: np.ndarray) -> dict[str, np.ndarray]:
        """Return the directional derivative of each fitted rate along ``step``."""
        relative_step = step[self.type] - step[self._hubs()]
        mean_step = np.add.reduceat(self.share * relative_step, self.starts)
        return {
            "type": self.type,
            "change": self.fitted * (relative_step - mean_step[self.owner]),
        }

    def reach(self, step: np.ndarray) -> dict[str, np.ndarray]:
        """Return an upper bound on how much ``step`` changes the log of any fitted rate."""
        high, low = (
            ufunc.reduceat(step[self.type], self.starts)
            for ufunc in (np.maximum, np.minimum)
        )
        return {"reach": (high - low).max(keepdims=True)}

    def _hubs(self) -> np.ndarray:
        return self.type[np.lexsort((-self.share, self.owner))[self.starts]][self.owner]


class _NewtonSolver:
    """Fit issue-type log factors to the ``target`` column of ``type_totals`` by Newton's method."""

    def __init__(self, type_sets: DataFrame, type_totals: pa.Table) -> None:
        add_package_to_worker_path(type_sets.sparkSession)
        self._type_sets = type_sets
        self._names = type_totals["issue_type"].combine_chunks()
        self._targets = type_totals["target"].to_numpy()
        self._logs = np.log(self._targets / type_totals["row_count"].to_numpy())

    def solve(self) -> np.ndarray:
        for _ in range(_MAX_NEWTON_STEPS):
            gradient, precondition = self._linearise()
            step = _conjugate_gradients(self._curvature, gradient, precondition, 0.1)
            batch_bounds = self._sweep(
                partial(_TypeSetBatch.reach, step=step), "reach DOUBLE"
            ).toArrow()
            max_change = pc.max(batch_bounds["reach"]).as_py() or 0
            # Small steps always increase the likelihood; damp large ones so that they do too.
            self._logs = self._logs + step * (
                math.log1p(max_change) / max_change if max_change > 1 else 1
            )
            if max_change < TOLERANCE:
                return self._logs
        raise ArithmeticError(
            f"the base rates did not settle in {_MAX_NEWTON_STEPS} steps"
        )

    def _linearise(self) -> tuple[np.ndarray, LinearMap]:
        """Return the gradient (target minus fitted, per type) and a sparse Hessian preconditioner.

        Each type's weaker links are merged into a single link to a dummy hub that is held fixed.
        """
        strength_window = Window.partitionBy("type").orderBy(F.desc("strength"), "hub")
        sum_exprs = [F.sum(name).alias(name) for name in ("fitted", "strength")]
        is_top_link = F.row_number().over(strength_window) <= _LINKS_PER_TYPE
        links = (
            self._sweep(
                _TypeSetBatch.links, "type INT, hub INT, fitted DOUBLE, strength DOUBLE"
            )
            .groupBy("type", "hub")
            .agg(*sum_exprs)
            .withColumn(
                "hub", F.when(is_top_link, F.col("hub")).otherwise(len(self._logs))
            )
            .groupBy("type", "hub")
            .agg(*sum_exprs)
        )
        type_ids, hub_ids, fitted, strengths = (
            column.to_numpy() for column in links.toArrow().columns
        )
        ridge = _RIDGE * self._targets
        diagonal = (
            self._per_type(type_ids, strengths)
            + self._per_type(hub_ids, strengths)
            + ridge
        )

        def apply_sparse_hessian(step: np.ndarray) -> np.ndarray:
            link_terms = strengths * (step[type_ids] - np.append(step, 0)[hub_ids])
            return (
                self._per_type(type_ids, link_terms)
                - self._per_type(hub_ids, link_terms)
                + ridge * step
            )

        def precondition(residual: np.ndarray) -> np.ndarray:
            return _conjugate_gradients(
                apply_sparse_hessian, residual, lambda r: r / diagonal, 1e-7
            )

        return self._targets - self._per_type(type_ids, fitted), precondition

    def _curvature(self, step: np.ndarray) -> np.ndarray:
        derivatives = self._sweep(
            partial(_TypeSetBatch.response, step=step), "type INT, change DOUBLE"
        )
        type_sums = derivatives.groupBy("type").sum("change").toArrow().columns
        return (
            self._per_type(*(c.to_numpy() for c in type_sums))
            + _RIDGE * self._targets * step
        )

    def _per_type(self, type_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(type_ids, values, len(self._logs) + 1)[:-1]

    def _sweep(
        self, batch_fn: Callable[[_TypeSetBatch], dict], schema: str
    ) -> DataFrame:
        type_names, log_factors = self._names, self._logs
        return self._type_sets.mapInArrow(
            lambda batches: (
                pa.record_batch(batch_fn(_TypeSetBatch.of(b, type_names, log_factors)))
                for b in batches
            ),
            schema,
        )


def _conjugate_gradients(
    matvec: LinearMap, rhs: np.ndarray, precondition: LinearMap, tolerance: float
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` to a relative ``tolerance`` on the preconditioned residual.

    Exact arithmetic needs at most one iteration per unknown. If rounding error stalls convergence
    for many times that, the current solution is returned; it is still a descent direction.
    """
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = precondition(rhs)
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(_STEPS_PER_UNKNOWN * len(rhs)):
        if not norm_sq > tolerance**2 * initial_norm_sq:
            break
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        norm_sq, prev_norm_sq = residual @ preconditioned, norm_sq
        direction = preconditioned + norm_sq / prev_norm_sq * direction
    return solution
