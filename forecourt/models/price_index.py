"""Regional price index, controlling for the mix of cars sold in each location.

This is a ridge regression of log price on four factors. Each listing has a single location, so any
number of locations can be eliminated from the normal equations independently on the executors.
What remains is a small system over the levels of the other three factors, which is solved exactly.

Malformed text can give those factors too many levels for the dense system. The rarest then stay in a
DataFrame, and updates to their effects alternate with the exact solve for the others until convergence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exp,
    explode_outer,
    expr,
    get,
    inline,
    lit,
    log,
    pmod,
    struct,
    when,
)

from forecourt.operators.relational import create_small_dataframe
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import materialize, release

CONTROLS = ("year", "condition", "title_status")
# The control factors normally have a few dozen levels in total; the dense system is quadratic in that number.
DENSE_LEVELS = 1_000
TOLERANCE = 1e-10

_CELL = ["location", *CONTROLS]
_LEVEL = ["factor", "level"]
_EFFECTS = "factor string, level string, listings bigint, effect double"


def compute_regional_price_index(
    listings: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Return the ``price_index`` for each ``level`` of each ``factor``, where 1 is the market average.

    The ridge ``penalty`` shrinks levels with few listings toward 1.
    """
    cells = _build_cells(listings)
    levels = _collect_control_levels(cells)
    adjusted_cells = cells = cells.withColumn("slots", _control_level_slots(levels))
    rare = (
        _explode_rare_levels(cells, len(levels))
        .groupBy(_LEVEL)
        .agg(F.sum("listings").alias("listings"))
    )
    rare = rare.withColumn("effect", lit(0.0))
    max_step = float(len(levels) == DENSE_LEVELS)
    while True:
        locations = _aggregate_locations(adjusted_cells)
        effects = _solve_control_effects(
            adjusted_cells, locations, len(levels), penalty
        )
        location_effects = _compute_location_effects(
            locations, [*effects, 0.0], penalty
        )
        if max_step < TOLERANCE:
            break
        updated_rare = _update_rare_effects(
            rare,
            _compute_residuals(adjusted_cells, location_effects, [*effects, 0.0]),
            len(levels),
            penalty,
        )
        release(rare, adjusted_cells)
        rare = updated_rare
        adjusted_cells = _subtract_rare_effects(cells, updated_rare, len(levels))
        max_step = rare.agg(F.max(F.abs("step"))).first()[0] or 0.0

    control_rows = [
        (*level, effect) for level, effect in zip(levels, effects, strict=True)
    ]
    control_effects = create_small_dataframe(
        listings.sparkSession, control_rows, _EFFECTS
    )
    all_effects = location_effects.unionByName(control_effects).unionByName(
        rare.select(control_effects.columns)
    )
    return all_effects.select(
        "factor", "level", "listings", exp("effect").alias("price_index")
    )


def _explode_rare_levels(cells: DataFrame, overflow_slot: int) -> DataFrame:
    """Explode each cell into one row per ``factor`` with a rare ``level``, with their count in ``rare_levels``."""
    level_structs = [
        when(
            col("slots")[index] == overflow_slot,
            struct(lit(name).alias("factor"), col(name).alias("level")),
        )
        for index, name in enumerate(CONTROLS)
    ]
    rare_levels = array_compact(array(*level_structs))
    return cells.select(
        "*", F.size(rare_levels).alias("rare_levels"), inline(rare_levels)
    )


def _compute_residuals(
    cells: DataFrame, location_effects: DataFrame, slot_effects: list[float]
) -> DataFrame:
    """Subtract the location and slot effects from each cell's ``excess``."""
    location_lookup = location_effects.select(col("level").alias("location"), "effect")
    joined = lookup_join(
        cells, location_lookup, ["location"], spread_by=struct(*CONTROLS)
    )
    fitted = aggregate(
        "slots",
        "effect",
        lambda acc, slot: acc + get(lit(slot_effects), slot.cast("int")),
    )
    return joined.withColumn("excess", col("excess") - col("listings") * fitted).drop(
        "effect"
    )


def _update_rare_effects(
    rare: DataFrame, residuals: DataFrame, overflow_slot: int, penalty: float
) -> DataFrame:
    """Update each rare effect by one ``step``, damped to prevent overshooting where rare levels share a cell."""
    weight = F.sum(col("listings") * col("rare_levels")).alias("weight")
    sums = (
        _explode_rare_levels(residuals, overflow_slot)
        .groupBy(_LEVEL)
        .agg(F.sum("excess").alias("excess"), weight)
    )
    step = (col("excess") - penalty * col("effect")) / (col("weight") + penalty)
    updated = rare.join(sums, _LEVEL).withColumns(
        {"step": step, "effect": col("effect") + step}
    )
    return materialize(updated.drop("excess", "weight"), "rare-levels")


def _subtract_rare_effects(
    cells: DataFrame, rare: DataFrame, overflow_slot: int
) -> DataFrame:
    cell_effects = lookup_join(
        _explode_rare_levels(cells, overflow_slot),
        rare.select(*_LEVEL, "effect"),
        _LEVEL,
        spread_by="location",
    )
    offsets = cell_effects.groupBy(_CELL).agg(
        F.sum(col("listings") * col("effect")).alias("offset")
    )
    adjusted_excess = col("excess") - coalesce("offset", lit(0.0))
    return materialize(
        cells.join(offsets, _CELL, "left")
        .withColumn("excess", adjusted_excess)
        .drop("offset"),
        "price-cells",
    )


def _build_cells(listings: DataFrame) -> DataFrame:
    """Return the ``listings`` count and ``excess`` (sum of mean-centred log prices) per combination of levels."""
    cells = materialize(
        listings.filter(col("price") > 0)
        .dropna(subset=["location", *CONTROLS])
        .groupBy(
            "location", *[col(name).cast("string").alias(name) for name in CONTROLS]
        )
        .agg(count("*").alias("listings"), F.sum(log("price")).alias("log_prices")),
        "price-cells",
    )
    mean_log_price = (
        cells.agg(F.sum("log_prices") / F.sum("listings")).first()[0] or 0.0
    )
    return cells.withColumn(
        "excess", col("log_prices") - mean_log_price * col("listings")
    )


def _aggregate_cells(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.sum("listings").alias("listings"), F.sum("excess").alias("excess")
    )


def _collect_control_levels(cells: DataFrame) -> list[Row]:
    """Collect the most frequent control levels as (factor, level, listing count). A level's index is its slot."""
    by_level = cells.unpivot(["listings"], list(CONTROLS), *_LEVEL).groupBy(_LEVEL)
    return (
        by_level.agg(F.sum("listings").alias("total"))
        .orderBy(desc("total"), *_LEVEL)
        .limit(DENSE_LEVELS)
        .collect()
    )


def _control_level_slots(levels: list[Row]) -> Column:
    """Map a cell's control levels to their slots. Rare levels share an overflow slot at the end."""
    level_keys = lit([f"{row.factor}={row.level}" for row in levels]).cast(
        "array<string>"
    )
    positions = [
        array_position(level_keys, concat(lit(f"{name}="), name)) for name in CONTROLS
    ]
    return array(*[pmod(position - 1, lit(len(levels) + 1)) for position in positions])


def _aggregate_locations(cells: DataFrame) -> DataFrame:
    """Return each location's total ``listings`` and ``excess``, and its ``mix`` (listing counts per slot)."""
    by_slot = _aggregate_cells(
        cells.withColumn("slot", explode_outer("slots")), "location", "slot"
    )
    return by_slot.groupBy("location").agg(
        collect_list(struct("slot", "listings")).alias("mix"),
        expr(f"sum(listings) div {len(CONTROLS)}").alias("listings"),
        (F.sum("excess") / len(CONTROLS)).alias("excess"),
    )


def _compute_location_effects(
    locations: DataFrame, slot_effects: list[float], penalty: float
) -> DataFrame:
    """Estimate each location's effect from the part of its ``excess`` that the control effects do not explain."""
    effects_array = lit(slot_effects).cast("array<double>")
    explained = aggregate(
        "mix",
        lit(0.0),
        lambda acc, entry: acc
        + entry["listings"] * get(effects_array, entry["slot"].cast("int")),
    )
    return locations.select(
        lit("location").alias("factor"),
        col("location").alias("level"),
        "listings",
        ((col("excess") - explained) / (col("listings") + penalty)).alias("effect"),
    )


def _solve_control_effects(
    cells: DataFrame, locations: DataFrame, size: int, penalty: float
) -> list[float]:
    """Solve the normal equations for the control levels after eliminating the locations (Schur complement).

    The control and location terms are both sums of ``weight * x x'`` and ``target * x`` over sparse vectors ``x``.
    """
    control_terms = _aggregate_cells(cells, "slots").select(
        "slots",
        array_repeat(lit(1).cast("long"), len(CONTROLS)).alias("values"),
        col("listings").cast("double").alias("weight"),
        col("excess").alias("target"),
    )
    shrinkage = -1 / (col("listings") + penalty)
    location_terms = locations.select(
        "mix.slot", "mix.listings", shrinkage, shrinkage * col("excess")
    )

    def accumulate_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_system = np.zeros((size + 1, size + 2))
        for batch in batches:
            vectors = np.zeros((batch.num_rows, size + 1))
            vectors[batch["slots"].value_parent_indices(), batch["slots"].flatten()] = (
                batch["values"].flatten()
            )
            partial_system[:, :-1] += (vectors.T * batch["weight"].to_numpy()) @ vectors
            partial_system[:, -1] += vectors.T @ batch["target"].to_numpy()
        flat_indices = np.flatnonzero(partial_system)
        yield pa.record_batch(
            {"entry": flat_indices, "value": partial_system.ravel()[flat_indices]}
        )

    summed = (
        control_terms.union(location_terms)
        .mapInArrow(accumulate_equations, "entry bigint, value double")
        .groupBy("entry")
        .sum("value")
    )
    flat_indices, values = (column.to_numpy() for column in summed.toArrow().columns)
    system = np.zeros((size + 1, size + 2))
    system.flat[flat_indices] = values
    return np.linalg.solve(
        system[:size, :size] + penalty * np.eye(size), system[:size, -1]
    ).tolist()
