"""Mix sources to target weights over a training curriculum, using only built-in DataFrame functions.

Training runs from position 0 to position 1. A source's *schedule* lists its weights at equally spaced positions, with
linear interpolation in between. The schedule's integral up to a position, scaled to the source's target, is the
source's cumulative demand. Each source's documents are concatenated in a seeded order that repeats every epoch, and
each copy of a document is scheduled at the position where demand reaches its midpoint. Sorting by position gives the
training order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    floor,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from airshed.llm.frames import ROW_COLUMN, expand_struct_once, pack_rows, unpack_rows
from airshed.llm.text import word_count
from airshed.operators.lookup import Lookup
from airshed.operators.numbering import add_global_row_numbers
from airshed.session import materialize
from airshed.settings import SEED

# Columns that determine a row's sampling order within its source.
_SAMPLING_KEY = ("source", "lot", "size")


@dataclass(frozen=True)
class MixtureConfig:
    """Budget and sampling settings for a data mixture.

    The sources share ``budget`` times the total corpus size, and each is capped at ``max_epochs`` times its own size.
    ``size_column`` names a column of document sizes, such as token counts; the word count is used by default.
    Up to ``max_adjacent_repeats`` duplicates of a row are sampled consecutively; more are spread over the epoch.
    """

    budget: float = 1.5
    max_epochs: int = 2
    size_column: str | None = None
    seed: int = SEED
    max_adjacent_repeats: int = 1_000

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mixture needs a budget of 0 or more and at least one epoch."
            )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return each ``source`` in ``docs`` with a ``schedule``, assigned round-robin in code point order, nulls last."""
    sources, _ = add_global_row_numbers(
        docs.select("source").distinct(), asc_nulls_last("source")
    )
    choices = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return sources.select(
        "source",
        choices[(col("row_no") % len(schedules)).cast("int")].alias("schedule"),
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    keep_text: bool = True,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``positions`` (one per sampled copy) to ``docs``.

    ``schedules`` has one row per ``source`` with its ``schedule``; a single weight means a constant schedule. The
    budget is allocated in proportion to mean weight. Each target is limited to the source's cap, and the excess is
    redistributed among the other sources. Documents are never split, so a source's total ``taken`` can differ from
    its target by up to half a document.

    Null is treated as a regular source. Sources without a schedule and documents of size 0, such as null texts, are
    not sampled. Duplicate rows are sampled as separate documents. The result is deterministic for any partitioning.

    Cumulative sizes for a source of n documents are computed in about sqrt(n) blocks of sqrt(n) documents, so no
    source has to fit in one task. Neither do the duplicates of one row, such as many copies of a text with a null id.
    With ``keep_text=False``, the same plan is returned without the ``text`` column and the texts are read only once.
    """
    size = (
        greatest(config.size_column, lit(0)).cast("long")
        if config.size_column
        else word_count("text")
    )
    rows = pack_rows(
        docs,
        source=struct("source"),
        lot=xxhash64(lit(config.seed), "doc_id", "text"),
        size=size,
    )
    if keep_text:
        sizes = materialize(rows.select(*_SAMPLING_KEY))
    else:
        rows = materialize(
            rows.withColumn(ROW_COLUMN, col(ROW_COLUMN).dropFields("text"))
        )
        sizes = rows.select(*_SAMPLING_KEY)
    frequent_keys = Lookup.of(
        sizes.groupBy(*_SAMPLING_KEY)
        .count()
        .filter(col("count") > config.max_adjacent_repeats),
        _SAMPLING_KEY,
    )
    if not frequent_keys.values.isEmpty():
        rows = _salt_frequent_keys(rows, frequent_keys)
        sizes = materialize(_salt_frequent_keys(sizes, frequent_keys))
    sources = _with_targets(materialize(_summarize_sources(sizes, schedules)), config)
    block_counts = Lookup.of(sources.select("source", "n_blocks"), ["source"])

    def assign_blocks(df: DataFrame) -> DataFrame:
        block = floor((col("lot") / 2.0**64 + 0.5) * col("n_blocks"))
        return (
            block_counts.attach(df, spread_by="lot")
            .withColumn("block", block)
            .drop("n_blocks")
        )

    blocks = (
        assign_blocks(sizes)
        .groupBy("source", "block")
        .agg(F.sum("size").alias("size"))
        .select(
            "source",
            "block",
            _preceding_size(["source"], ["block"]).alias("block_start"),
        )
        .join(
            sources.select("source", "source_size", "target", "schedule", "areas"),
            "source",
        )
    )
    midpoint = (
        col("block_start")
        + _preceding_size(["source", "block"], ["lot", "size"])
        + col("size") / 2
    )
    with_midpoints = (
        assign_blocks(rows)
        .join(blocks, ["source", "block"])
        .withColumn("middle", midpoint)
    )

    epochs = sequence(lit(0), lit(config.max_epochs - 1))
    offsets = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    sampled_offsets = F.filter(
        offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_offsets, lambda offset: _schedule_quantile(offset / col("target"))
    )
    with_positions = with_midpoints.select(
        "*", expand_struct_once(struct(positions.alias("positions")))
    )
    plan = with_positions.withColumn("taken", F.size("positions") * col("size"))
    return unpack_rows(plan, "size", "source_size", "target", "taken", "positions")


def mix_documents(
    docs: DataFrame, schedules: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return one row per copy sampled by ``plan_mix``, with its 0-based ``epoch``, globally sorted by ``position``."""
    plan = plan_mix(docs, schedules, config)
    copies = pack_rows(plan, due=col("positions")).select(
        "*", posexplode("due").alias("epoch", "position")
    )
    return (
        unpack_rows(copies, "epoch", "position")
        .drop("positions")
        .orderBy("position", "source", "doc_id")
    )


def _salt_frequent_keys(df: DataFrame, frequent_keys: Lookup) -> DataFrame:
    """Salt the ``lot`` hash so that each of the ``count`` duplicates of a frequent key gets a distinct value."""
    # Duplicates differ only by input partition, and a retried task reads the same rows from that partition.
    with_counts = frequent_keys.attach(
        df.withColumn("origin", spark_partition_id()), "left", spread_by="origin"
    )
    duplicates, _ = add_global_row_numbers(
        with_counts.filter(col("count").isNotNull()), *_SAMPLING_KEY, "origin"
    )
    # Any n consecutive row numbers cover each value modulo n once, so the salts do not depend on the partitioning.
    salted = duplicates.withColumn("lot", xxhash64("lot", col("row_no") % col("count")))
    return (
        with_counts.filter(col("count").isNull())
        .select(*df.columns)
        .union(salted.select(*df.columns))
    )


def _preceding_size(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _summarize_sources(sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's size, block count, schedule, cumulative ``areas`` at each schedule knot and mean weight."""
    weights = col("schedule")
    is_valid = forall(
        weights,
        lambda weight: coalesce((weight >= 0) & (weight < float("inf")), lit(False)),
    )
    schedule = (
        when(
            ~is_valid | (F.size(weights) == 0),
            raise_error("A schedule needs finite weights of 0 or more."),
        )
        .when(F.size(weights) == 1, concat(weights, weights))
        .otherwise(weights)
    )
    validated = schedules.select(
        struct("source").alias("source"),
        schedule.cast("array<double>").alias("schedule"),
    )

    areas = aggregate(
        sequence(lit(1), F.size(weights) - 1),
        array(lit(0.0)).cast("array<double>"),
        lambda acc, knot: array_append(
            acc, acc[knot - 1] + (weights[knot - 1] + weights[knot]) / 2
        ),
    )
    return (
        sizes.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"), ceil(sqrt(count("*"))).alias("n_blocks")
        )
        .join(
            validated.groupBy("source").agg(F.max("schedule").alias("schedule")),
            "source",
            "left",
        )
        .withColumn("areas", areas)
        .withColumn(
            "weight",
            coalesce(element_at("areas", -1) / (F.size("areas") - 1), lit(0.0)),
        )
    )


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit of weight until no more sources reach their cap."""
    cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= per_weight * weight
        total, n_capped, capped_size, uncapped_weight = sources.select(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, per_weight * weight))
        per_weight = max(
            per_weight, (config.budget * total - capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped


def _schedule_quantile(fraction: Column) -> Column:
    """Return the position where the row's ``schedule`` reaches ``fraction`` of its total area, for 0 < fraction < 1."""
    schedule = col("schedule")
    areas = col("areas")
    demand = fraction * element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < demand)) - 1
    residual = demand - areas[segment]
    intercept = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    # Solve intercept * x + slope * x^2 / 2 = residual, using the form of the root that also holds for a slope of 0.
    offset = (
        2
        * residual
        / (
            intercept
            + sqrt(greatest(intercept * intercept + 2 * slope * residual, lit(0.0)))
        )
    )
    return (segment + offset) / (F.size(areas) - 1)
