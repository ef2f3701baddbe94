"""Resampling for uncertainty and significance: Poisson bootstrap and margin-preserving basket randomisation."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tillwise.operators.baskets import Baskets, sum_weights
from tillwise.operators.itemsets import union_all
from tillwise.operators.stored import checkpointed, task_count_for_rows

# Each Curveball trade roughly halves the remaining co-occurrence signal.
BURN_IN_TRADES = 16
TRADES_PER_SHUFFLE = 4
SETS_PER_STEP = 10_000
# Approximate maximum number of baskets per lane, a partition of whole blocks processed by one task.
LANE_BASKETS = 250_000

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bootstrap(weighted_rows: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Replicate distinct weighted rows per ``resample`` with a resampled ``freq``, dropping zero counts.

    Uses the Poisson bootstrap, the standard approximation to sampling with replacement that needs no
    coordination between tasks (Chamandy et al. 2012). A row's draws are exact for any weight and
    depend only on its values and the seed.
    """

    @pandas_udf("array<bigint>")
    def sample_poisson(row_seeds: pd.Series, means: pd.Series) -> pd.Series:
        generators = (np.random.default_rng(row_seed % 2**64) for row_seed in row_seeds)
        return pd.Series(
            [rng.poisson(mean, resamples) for rng, mean in zip(generators, means)]
        )

    draws = sample_poisson(xxhash64(lit(seed), *weighted_rows.columns), "freq")
    other_cols = (name for name in weighted_rows.columns if name != "freq")
    return weighted_rows.select(
        *other_cols, posexplode(draws).alias("resample", "freq")
    ).where("freq > 0")


@dataclass(frozen=True)
class CurveballChain:
    """A Markov chain of randomised basket samples (``shuffles``) that preserve basket sizes and item counts.

    Baskets trade items within random blocks of about ``block_baskets``. They are assigned to new blocks in
    each of ``deals`` rounds, so an item can reach any basket and no count is tied to a block.
    """

    shuffles: int
    deals: int
    block_baskets: int
    seed: int

    def __post_init__(self) -> None:
        if not (0 < 2 * self.deals <= self.shuffles and self.block_baskets > 1):
            raise ValueError(
                f"each deal needs two shuffles and each block two baskets, got {self}"
            )

    def counts(self, baskets: Baskets, key: str, itemsets: DataFrame) -> DataFrame:
        """Return ``(items, shuffle, freq, variance)`` per itemset and sample. Baskets must be unweighted and non-empty.

        Per-block variances are summed like the counts, which gives a far more precise ``variance`` than
        estimating it from an itemset's few total counts.

        Itemsets are sent to each partition (``lane``) once and their counts are summed there. After the first round,
        baskets moving between two partitions are serialised into one row, so Spark handles each basket only once.
        """
        n_blocks = self._blocks(baskets)
        n_rounds = self._deals(baskets)
        n_partitions = min(
            n_blocks,
            task_count_for_rows(itemsets.sparkSession, baskets.count, LANE_BASKETS),
        )
        replicated_itemsets = itemsets.select(
            "items", explode(sequence(lit(0), lit(n_partitions - 1))).alias("lane")
        )
        hashes = (xxhash64(lit(self.seed), lit(i), "key") for i in range(n_rounds))
        block_cols = {
            f"block_{i}": pmod(hashed, lit(n_blocks)).cast("int")
            for i, hashed in enumerate(hashes)
        }
        state = baskets.frame.select(col(key).alias("key"), "items").withColumns(
            block_cols
        )
        state = state.withColumn("lane", col("block_0") % n_partitions)
        results = []
        schema = f"items {dict(state.dtypes)['items']}, counts array<bigint>, variance double, lane int, bundle binary"
        for round_id, sample_ids in enumerate(
            np.array_split(range(self.shuffles), n_rounds)
        ):
            rows = state.unionByName(
                replicated_itemsets.withColumn("is_set", lit(True)),
                allowMissingColumns=True,
            )
            shuffler = _lane_shuffler(round_id, sample_ids, self.seed, n_partitions)
            output = checkpointed(
                rows.repartitionById(n_partitions, "lane")
                .groupBy("lane")
                .applyInArrow(shuffler, schema)
            )
            state = output.where("bundle IS NOT NULL").select("lane", "bundle")
            round_counts = output.selectExpr(
                "items", "variance", "posexplode(counts) AS (step, freq)"
            )
            results.append(
                round_counts.withColumn("shuffle", col("step") + int(sample_ids[0]))
            )
        return (
            union_all(results)
            .groupBy("items", "shuffle")
            .agg(*sum_weights(["freq", "variance"]))
        )

    def critical_z_score(self, baskets: Baskets, alpha: float) -> float:
        """Return the one-sided critical z-score at level ``alpha`` for the null distribution from ``counts``.

        The mean and variance are estimated, so this is a quantile of Student's t (after Wallace 1959).
        """
        dof = self._blocks(baskets) * (self.shuffles - self._deals(baskets))
        adjusted_z = NormalDist().inv_cdf(1 - alpha) * (8 * dof + 3) / (8 * dof + 1)
        return math.sqrt(
            dof * math.expm1(adjusted_z**2 / dof) * (1 + 1 / self.shuffles)
        )

    def _blocks(self, baskets: Baskets) -> int:
        return max(1, math.ceil(baskets.count / self.block_baskets))

    def _deals(self, baskets: Baskets) -> int:
        """Return the number of rounds. A single block needs only one, since reassignment would be a no-op."""
        return self.deals if self._blocks(baskets) > 1 else 1


def _lane_shuffler(
    round_id: int, numbers: np.ndarray, seed: int, n_partitions: int
) -> Callable[[pa.Table], pa.Table]:
    """Build the ``applyInArrow`` function that randomises a partition's baskets and counts its itemsets.

    If another round follows, the function also emits the last sample, serialised per destination partition.
    """
    block_col = f"block_{round_id}"
    next_block_col = f"block_{round_id + 1}"

    def randomise_partition(rows: pa.Table) -> pa.Table:
        itemset_table = rows.filter(rows["is_set"]).select(["items"])
        baskets = rows.filter(rows["is_set"].is_null()).drop_columns(["lane", "is_set"])
        if round_id and len(baskets):
            baskets = pa.concat_tables(
                pa.ipc.open_stream(payload.as_py()).read_all()
                for payload in baskets["bundle"]
            )
        itemsets = itemset_table["items"].to_pylist()
        shuffled_blocks = []
        totals = np.zeros((len(itemset_table), len(numbers)), dtype=np.int64)
        variance = np.zeros(len(itemset_table))
        for block_id, block in (
            _iter_groups(baskets, baskets[block_col].to_numpy()) if len(baskets) else ()
        ):
            block = block.sort_by("key")
            rng = np.random.default_rng([seed, block_id, numbers[0]])
            shuffled, counts = _shuffle_and_count(
                block["items"].combine_chunks(), itemsets, numbers, rng
            )
            totals = totals + counts
            variance = variance + counts.var(axis=1, ddof=1)
            shuffled_blocks.append(
                block.drop_columns([block_col, "items"]).append_column(
                    "items", shuffled
                )
            )

        payloads = {}
        if next_block_col in baskets.column_names and shuffled_blocks:
            sample = pa.concat_tables(shuffled_blocks)
            payloads = {
                lane: _serialise_table(group)
                for lane, group in _iter_groups(
                    sample, sample[next_block_col].to_numpy() % n_partitions
                )
            }
        state = pa.table(
            {
                "lane": pa.array([*payloads], pa.int32()),
                "bundle": pa.array(payloads.values(), pa.binary()),
            }
        )
        count_table = itemset_table.append_column(
            "counts", pa.array(list(totals), pa.list_(pa.int64()))
        )
        count_table = count_table.append_column("variance", pa.array(variance))
        return pa.concat_tables([count_table, state], promote_options="default")

    return randomise_partition


def _iter_groups(rows: pa.Table, numbers: np.ndarray) -> Iterator[tuple[int, pa.Table]]:
    """Group ``rows`` by the IDs in ``numbers`` and yield each ID with its rows."""
    sorted_rows = rows.take(np.argsort(numbers, kind="stable"))
    group_ids, sizes = np.unique(numbers, return_counts=True)
    for group_id, end, size in zip(group_ids.tolist(), sizes.cumsum(), sizes):
        yield group_id, sorted_rows.slice(end - size, size)


def _serialise_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _shuffle_and_count(
    baskets: pa.ListArray,
    itemsets: list[list],
    numbers: np.ndarray,
    rng: np.random.Generator,
) -> tuple[pa.ListArray, np.ndarray]:
    """Draw one sample per ID in ``numbers``; return the final baskets and ``counts[itemset, sample]``."""
    entries = baskets.flatten().dictionary_encode()
    items, owners = (
        arr.to_numpy().astype(np.intp)
        for arr in (entries.indices, baskets.value_parent_indices())
    )
    # Pad shorter itemsets by repeating their items. Items missing from the block map to the last row, which stays empty.
    codes = {name: code for code, name in enumerate(entries.dictionary.to_pylist())}
    max_length = max(map(len, itemsets), default=0)
    itemset_codes = np.array(
        [
            [codes.get(name, -1) for name in (itemset * max_length)[:max_length]]
            for itemset in itemsets
        ]
    )
    # Pad rows to whole 64-bit words so that each popcount covers 64 baskets.
    incidence = np.zeros(
        (len(codes) + 1, 64 * math.ceil(len(baskets) / 64)), dtype=bool
    )
    incidence[items, owners] = True
    flat_incidence = incidence.reshape(-1)
    starts = items * incidence.shape[1]

    counts = np.empty((len(itemsets), len(numbers)), dtype=np.int64)
    for step, sample_id in enumerate(numbers):
        for _ in range(TRADES_PER_SHUFFLE if sample_id else BURN_IN_TRADES):
            _curveball_trade(flat_incidence, starts, owners, len(baskets), rng)
        bits = np.packbits(incidence, axis=1).view(np.uint64)
        for offset in range(0, len(itemsets), SETS_PER_STEP):
            batch = slice(offset, offset + SETS_PER_STEP)
            counts[batch, step] = np.bitwise_count(
                np.bitwise_and.reduce(bits[itemset_codes[batch]], axis=1)
            ).sum(axis=1)
    items_by_basket = baskets.flatten().take(np.argsort(owners, kind="stable"))
    return (
        pa.ListArray.from_arrays(baskets.offsets, items_by_basket, baskets.type),
        counts,
    )


def _curveball_trade(
    flat_incidence: np.ndarray,
    starts: np.ndarray,
    owners: np.ndarray,
    n_baskets: int,
    rng: np.random.Generator,
) -> None:
    """Apply one global Curveball trade (Carstens et al. 2018) in place.

    Baskets are paired at random. Each pair redistributes the items in its symmetric difference, preserving
    both basket sizes. ``flat_incidence[starts[entry] + basket]`` indicates whether a basket contains
    an entry's item.
    """
    permutation = rng.permutation(n_baskets)
    positions = np.empty(n_baskets, dtype=np.int32)
    positions[permutation] = np.arange(n_baskets, dtype=np.int32)
    partners = permutation.take(positions ^ 1, mode="clip")
    tradable = np.flatnonzero(~flat_incidence.take(starts + partners.take(owners)))
    sources = owners.take(tradable)
    item_offsets = starts.take(tradable)
    source_positions = positions.take(sources)
    targets = np.empty_like(sources)
    targets[
        _fast_argsort((source_positions >> 1) + rng.random(len(tradable)) * 0.5)
    ] = permutation.take(np.sort(source_positions))
    flat_incidence[item_offsets + sources] = False
    flat_incidence[item_offsets + targets] = True
    owners[tradable] = targets


def _fast_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort non-negative doubles with the faster ``np.sort`` by packing each index into its value's low bits."""
    index_mask = (1 << len(values).bit_length()) - 1
    packed = np.sort(values.view(np.int64) & ~index_mask | np.arange(len(values)))
    has_unique_keys = ((packed[1:] ^ packed[:-1]) > index_mask).all()
    return packed & index_mask if has_unique_keys else np.argsort(values)
