"""Resample a corpus to target mixture weights using soft domain assignments.

Each document gets a sampling rate, its expected number of copies. Its tokens are attributed to
domains in proportion to the classifier's posteriors, and in full to its source. Projected gradient
descent finds rates in [0, max_rate] that minimize the squared error of the expected token totals.

Each domain and source is a row (``entry``) in one DataFrame, so there may be any number of sources.
Each step updates a document's rate from the errors of its entries. The error history and step sizes
are therefore the full optimizer state: any task can recompute a rate, so rates are never persisted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from staymetrics.functions.text import quoted
from staymetrics.llm.corpus import sanitize_text
from staymetrics.llm.domains import DomainClassifier
from staymetrics.operators.frames import create_small_dataframe
from staymetrics.operators.skew import skew_join
from staymetrics.sources.scratch import Store, materialize, workspace

# Stop when all relative errors are within this tolerance, or change by less than a tenth of it.
TOLERANCE = 1e-3
MAX_PASSES = 50

# Target weights: by name, or as an exponent on the current shares (1 keeps them, 0 is uniform).
Weights = Mapping[str | None, float] | float

_SCALE = "greatest(natural_tokens, 1)"
_ERROR = f"(expected_tokens - target_tokens) / {_SCALE}"

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class _DescentState:
    """Optimizer state: the step ``sizes`` and the ``entries`` with their ``errors`` before each step.

    ``domain_errors`` is a copy of the domains' errors, in domain order, sent in the task closure.
    """

    start: float
    max_rate: float
    entries: DataFrame
    domain_errors: Sequence[Sequence[float]] = ()
    sizes: tuple[float, ...] = ()

    def rated(self, members: DataFrame) -> DataFrame:
        """Add ``rate`` and its latest change, ``last_move``, from ``source`` and ``posteriors``."""
        return self.rated_by(members, F.col("posteriors"), _to_matrix)

    def rated_by(
        self,
        df: DataFrame,
        input_col: Column,
        get_posteriors: Callable[[pa.Array], np.ndarray],
    ) -> DataFrame:
        """Add rates, computing posteriors in the same UDF so a task needs only one Python worker."""
        initial_rate = float(self.start)
        max_rate = self.max_rate
        domain_errors = self.domain_errors
        steps = [
            (size, [history[i] for history in domain_errors])
            for i, size in enumerate(self.sizes)
        ]

        def compute_rates(values: pa.Array, source_errors: pa.Array) -> pa.Array:
            posteriors = get_posteriors(values)
            prev_rates = rates = np.full(len(values), initial_rate)
            for (step_size, domain_error), source_error in zip(
                steps, _to_matrix(source_errors).T
            ):
                unclipped = rates - step_size * (
                    posteriors @ domain_error + source_error
                )
                prev_rates = rates
                rates = np.clip(unclipped, 0, max_rate)
            return pa.StructArray.from_arrays(
                [rates, rates - prev_rates], ["rate", "last_move"]
            )

        rates_udf = F.arrow_udf(
            compute_rates, "struct<rate: double, last_move: double>"
        )
        errors = F.coalesce("errors", F.array_repeat(F.lit(0.0), len(self.sizes)))
        keyed = df.withColumn("entry", _entry_key("source", F.col("source")))
        joined = skew_join(
            keyed, self.entries.select("entry", "errors"), "entry", "left"
        )
        with_rates = joined.withColumn("rates", rates_udf(input_col, errors))
        return with_rates.select(*df.columns, "rates.*")


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``members`` holds the fitted documents; ``totals`` summarizes the fit."""

    classifier: DomainClassifier
    descent: _DescentState
    members: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        domain_weights: Weights,
        source_weights: Weights,
        budget: float = 1.0,
        max_rate: float = 4.0,
    ) -> Mixture:
        """Fit sampling rates for a mixture with ``budget`` times the tokens of ``docs``.

        Weights are normalized to sum to 1 over the names that have tokens; missing weights default
        to 0. Infeasible targets are approximated. Every row counts, regardless of its id. Null text
        has no tokens, and a null source is treated as a regular source. If there are no tokens at
        all, every rate equals the budget. Other columns are ignored.
        """
        if not 0 < budget <= max_rate:
            raise ValueError("the budget must be positive and at most max_rate")
        classified = docs.select(
            "doc_id", "source", classifier.describe().alias("described")
        )
        members = materialize(classified.select("doc_id", "source", "described.*"))
        with workspace(docs.sparkSession) as store:
            natural_totals = store(
                _aggregate_by_entry(
                    members, classifier.domains, natural_tokens="n_tokens"
                )
            )
            entries = (
                _with_targets(natural_totals, "domain", domain_weights, budget)
                .union(_with_targets(natural_totals, "source", source_weights, budget))
                .withColumn("expected_tokens", F.col("natural_tokens") * budget)
            )
            best_state = _run_gradient_descent(
                members,
                classifier.domains,
                _DescentState(budget, max_rate, entries),
                store,
            )
            return cls(
                classifier,
                replace(best_state, entries=materialize(best_state.entries)),
                members,
            )

    @property
    def totals(self) -> DataFrame:
        """The natural, target and expected token counts per ``facet`` and ``name``."""
        return self.descent.entries.select(
            "entry.*", "natural_tokens", "target_tokens", "expected_tokens"
        )

    def rates(self, seed: int = 0) -> DataFrame:
        """Return ``members`` with their ``rate`` and the number of ``copies`` that ``sample`` emits."""
        with_rates = self.descent.rated(self.members).drop("last_move")
        return with_rates.withColumn("copies", _copies(seed))

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Resample ``docs`` by dropping or repeating unchanged rows according to their rates.

        A hash of ``doc_id`` rounds the rate up or down, so sampling is deterministic. Rows from a
        source not seen during fitting get their rate from their domains alone. No shuffle is
        needed unless there are too many sources to broadcast.
        """
        rows = docs.select(
            F.struct(*map(quoted, docs.columns)).alias("row"), "doc_id", "source"
        )
        with_rates = self.descent.rated_by(
            rows, sanitize_text("row.text"), self.classifier.posteriors
        )
        copies = F.explode(F.array_repeat(F.lit(0), _copies(seed)))
        return with_rates.select("row", copies).select("row.*")


def _entry_key(facet: str, name: Column) -> Column:
    """Build the join key for a domain or source. Using a struct lets null names match too."""
    return F.struct(
        F.lit(facet).alias("facet"), name.cast("string").alias("name")
    ).alias("entry")


def _copies(seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit("mixture"), F.lit(seed), "doc_id"), 32)
        / 2**32
    )
    return F.floor(F.col("rate") + uniform).cast("int")


def _aggregate_by_entry(
    members: DataFrame, domains: Sequence[str], **exprs: str
) -> DataFrame:
    """Sum each SQL expression per ``entry``, weighted by each document's share in that entry."""
    shares = [(_entry_key("source", F.col("source")), F.lit(1.0))]
    for i, name in enumerate(domains):
        shares.append((_entry_key("domain", F.lit(name)), F.col("posteriors")[i]))
    share_array = F.array(
        *(F.struct(entry, share.alias("share")) for entry, share in shares)
    )
    sums = (F.expr(f"sum(share * {expr})").alias(name) for name, expr in exprs.items())
    return members.select("*", F.inline(share_array)).groupBy("entry").agg(*sums)


def _with_targets(
    natural_totals: DataFrame, facet: str, weights: Weights, budget: float
) -> DataFrame:
    """Return a facet's entries with ``target_tokens``, allocating the token budget by weight."""
    entries = natural_totals.filter(F.col("entry.facet") == facet)
    weight = F.col("given")
    if isinstance(weights, Mapping):
        weights_df = create_small_dataframe(
            natural_totals.sparkSession, weights.items(), "name string, given double"
        )
        entries = entries.join(
            weights_df.select(_entry_key(facet, weights_df["name"]), weight),
            "entry",
            "left",
        )
    else:
        weight = F.pow("natural_tokens", weights)
    weight = F.coalesce(F.when(F.col("natural_tokens") > 0, weight), F.lit(0.0))
    summary = entries.agg(F.sum("natural_tokens"), F.sum(weight), F.min(weight))
    total_tokens, total_weight, min_weight = summary.first()
    if total_tokens and (min_weight < 0 or not total_weight):
        raise ValueError(
            "weights must not be negative, and must name something that has tokens"
        )
    target = weight * (budget * total_tokens / total_weight if total_tokens else 0.0)
    return entries.select("entry", "natural_tokens", target.alias("target_tokens"))


def _run_gradient_descent(
    members: DataFrame, domains: Sequence[str], state: _DescentState, store: Store
) -> _DescentState:
    """Take Barzilai-Borwein steps, one data pass each, and return the state with the lowest loss.

    Each squared error is divided by its natural total, and each document's gradient by its tokens.
    With two facets this bounds the curvature by 2, so an initial step size of 0.5 is safe.
    """
    initial_cols = ("array_repeat(0D, 0) AS errors", "0D AS change", "0D AS movement")
    entries = state.entries.selectExpr("*", *initial_cols)
    history = []
    while True:
        entries = store(
            entries.withColumn("errors", F.array_append("errors", F.expr(_ERROR)))
        )
        metrics = _measure_convergence(entries)
        errors = [metrics.domain_errors.get(name, [0.0]) for name in domains]
        state = replace(state, entries=entries, domain_errors=errors)
        history.append((metrics, state))
        stalled = state.sizes and metrics.greatest_change < TOLERANCE / 10
        if stalled or metrics.worst <= TOLERANCE or len(state.sizes) == MAX_PASSES:
            break
        state = replace(
            state, sizes=(*state.sizes, metrics.size if state.sizes else 0.5)
        )
        exprs = {
            "reached": "n_tokens * rate",
            "movement": "n_tokens * last_move * last_move",
        }
        entries = (
            entries.drop("movement")
            .join(_aggregate_by_entry(state.rated(members), domains, **exprs), "entry")
            .selectExpr(
                *(
                    "entry",
                    "natural_tokens",
                    "target_tokens",
                    "reached AS expected_tokens",
                ),
                *("errors", "reached - expected_tokens AS change", "movement"),
            )
        )
    metrics, state = min(history, key=lambda iteration: iteration[0].loss)
    if metrics.worst > 10 * TOLERANCE:
        _LOG.warning(
            "a target is missed by %.0f%% of the tokens available", 100 * metrics.worst
        )
    return state


def _measure_convergence(entries: DataFrame) -> Row:
    """Compute the convergence metrics and the next step ``size``."""
    return entries.selectExpr(
        f"sum(pow({_ERROR}, 2) * {_SCALE}) AS loss",
        f"coalesce(max(abs({_ERROR})), 0) AS worst",
        f"max(abs(change) / {_SCALE}) AS greatest_change",
        f"""try_divide(sum(movement) FILTER (WHERE entry.facet = 'source'),
            sum(change * change / {_SCALE})) AS size""",
        """map_from_entries(collect_list(struct(entry.name, errors))
            FILTER (WHERE entry.facet = 'domain')) AS domain_errors""",
    ).first()


def _to_matrix(lists: pa.Array) -> np.ndarray:
    flat = lists.flatten().to_numpy()
    return flat.reshape(len(lists), len(flat) // len(lists))
