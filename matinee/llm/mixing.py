"""Mix sources to target weights with Pareto order sampling (Rosén 1997), using only DataFrame operations.

A source whose target is 1.3 times its size contributes one full copy of every document plus a sample with 0.3 times
its words. Inclusion probability is proportional to document size; documents whose probability would exceed 1 are always
included. The rest are ranked by the ratio of random odds to inclusion odds, and the lowest ranks form the sample.

The result is a plan with one row per source, from which each document's copy count can be computed independently.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matinee.operators.joins import lookup_join
from matinee.operators.ranking import with_global_row_number
from matinee.sources.tables import materialize

# Ranks are log odds, so no band holds more than 1 / (4 * BANDS_PER_UNIT) of a source's documents on average.
BANDS_PER_UNIT = 4096
BANDS_PER_ZONE = 256


def word_count() -> Column:
    """Count the words in ``text``, splitting on ASCII whitespace. Null text counts as 0."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Sum document ``size`` per ``source`` as ``source_size``. A null source forms its own group."""
    return materialize(
        docs.groupBy(F.col("source").cast("string")).agg(
            F.sum(_non_negative_size()).alias("source_size")
        )
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by assigning ``weights`` round-robin to sources in code point order, nulls last."""
    numbered = with_global_row_number(
        sources.select("source", "source_size"), [_stratum_key()], "position"
    )
    weight_index = F.pmod(F.col("position") - 1, len(weights))
    return numbered.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    ).drop("position")


def with_targets(
    sources: DataFrame, total_share: float, max_copies: float
) -> DataFrame:
    """Add a ``target`` column that allocates ``total_share`` times the total word count in proportion to ``weight``.

    Each target is capped at ``max_copies`` times its ``source_size``, and the excess is redistributed among the other
    sources until none exceeds its cap. A source with a null or non-positive weight gets a target of 0.
    """
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_words = total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = next_words_per_weight


def plan_mix(
    docs: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    fixed: Literal["words", "documents"] = "words",
) -> DataFrame:
    """Compute the number of full copies and the Pareto rank cutoff for each source in ``targets``.

    ``docs`` must have ``doc_id``, ``source`` and ``size``, and is scanned three times. Each sample size is fixed before
    sampling, either in ``words``, which meets the target to within half a document, or as the expected number of
    ``documents``, which meets it on average. Only the rank band that contains the cutoff is sorted.
    """
    rates = materialize(_compute_sampling_rates(docs, targets))
    measure = {"words": F.col("size"), "documents": F.lit(1)}[fixed]
    ranked = _with_pareto_rank(docs, rates.withColumn("seed", F.lit(seed))).filter(
        F.col("rank").isNotNull()
    )
    ranked = ranked.select(
        "stratum", "band", "rank", "chance", measure.alias("measure")
    )

    # Duplicate rows share a rank. Aggregate them first so that they cannot inflate the window partition.
    midpoint = (
        F.sum("held").over(Window.partitionBy("stratum").orderBy("rank"))
        - F.col("held") / 2
    )
    cutoffs = (
        lookup_join(ranked, _find_cutoff_bands(ranked), ["stratum", "band"])
        .groupBy("stratum", "band", "room", "rank")
        .agg(F.sum("measure").alias("held"))
        .withColumn("inside", midpoint <= F.col("room"))
        .groupBy("stratum", F.col("band").alias("last_band"))
        .agg(F.max(F.when(F.col("inside"), F.col("rank"))).alias("last_rank"))
    )
    return materialize(
        rates.join(cutoffs, "stratum", "left").withColumn("seed", F.lit(seed))
    )


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, along with its source's ``source_size`` and ``target``.

    A document with no words or a null size gets only its source's full copies; a source that has no words or is missing
    from the plan gets none. Every row counts as a document. The random draw depends only on the id, even a null one, so
    results are deterministic and duplicate rows are sampled together.
    """
    added_columns = ["source_size", "target", "copies"]
    is_sampled = (
        (F.col("chance") >= 1)
        | (F.col("band") < F.col("last_band"))
        | (F.col("rank") <= F.col("last_rank"))
    )
    copies = F.coalesce("whole_copies", F.lit(0)) + F.when(is_sampled, 1).otherwise(0)
    return (
        _with_pareto_rank(docs.drop(*added_columns), plan)
        .withColumn("copies", copies.cast("int"))
        .select("doc.*", *added_columns)
    )


def explode_copies(docs: DataFrame) -> DataFrame:
    """Build the mixed dataset by repeating each row ``copies`` times."""
    return docs.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    ).drop("copies")


def _non_negative_size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))


def _stratum_key() -> Column:
    """Encode ``source`` as a non-null key that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _compute_sampling_rates(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's ``whole_copies`` and the ``chance_per_word`` that samples the remainder in expectation.

    If documents above a size threshold are always included, the rate follows from the cumulative sums of sizes and
    squared sizes up to that threshold. The correct threshold is the one that maximizes the rate. The window has one
    row per distinct size, not per document.
    """
    whole_copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = targets.select(
        _stratum_key().alias("stratum"),
        "source_size",
        "target",
        whole_copies.alias("whole_copies"),
    )
    size_counts = docs.groupBy(
        _stratum_key().alias("stratum"), _non_negative_size().alias("size")
    ).count()
    words = F.col("size") * F.col("count")
    size_window = Window.partitionBy("stratum").orderBy("size")
    guaranteed_words = F.col("source_size") - F.sum(words).over(size_window)
    remaining_words = (
        F.col("target")
        - F.col("whole_copies") * F.col("source_size")
        - guaranteed_words
    )
    rate = F.try_divide(
        remaining_words, F.sum(words * F.col("size").cast("double")).over(size_window)
    )
    rates = size_counts.join(sources, "stratum").withColumn("rate", rate)
    return rates.groupBy(*sources.columns).agg(F.max("rate").alias("chance_per_word"))


def _find_cutoff_bands(ranked: DataFrame) -> DataFrame:
    """Find the ``band`` containing each source's cutoff, and the sample quota (``room``) remaining for that band.

    The zone (a range of bands) is located first, so each running total covers only a few hundred rows per source.
    """
    expected = F.sum(F.col("chance") * F.col("measure")).alias("expected")
    bands = ranked.groupBy("stratum", "band").agg(
        F.sum("measure").alias("held"), expected
    )
    bands = materialize(
        bands.withColumn("zone", F.floor(F.col("band") / BANDS_PER_ZONE))
    )
    zones = bands.groupBy("stratum", "zone").agg(
        *(F.sum(name).alias(name) for name in ("held", "expected"))
    )
    sample_size = F.round(
        F.round(F.sum("expected").over(Window.partitionBy("stratum")), 3)
    )
    cutoff_zones = _find_cumulative_cutoff(
        zones.withColumn("room", sample_size), "zone"
    )
    return _find_cumulative_cutoff(
        lookup_join(bands, cutoff_zones, ["stratum", "zone"]), "band"
    )


def _find_cumulative_cutoff(totals: DataFrame, order_col: str) -> DataFrame:
    """Find each source's ``order_col`` value where cumulative ``held`` reaches ``room``, and the quota left before it."""
    preceding_total = F.sum("held").over(
        Window.partitionBy("stratum").orderBy(order_col)
    ) - F.col("held")
    remaining = totals.withColumn("room", F.col("room") - preceding_total)
    return materialize(
        remaining.filter("room > 0 AND room <= held").select(
            "stratum", order_col, "room"
        )
    )


def _with_pareto_rank(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each ``doc`` to its source's ``rates`` and add its inclusion probability (``chance``) and Pareto ``rank``.

    The rank is null unless the probability is strictly between 0 and 1.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        "doc_id",
        _stratum_key().alias("stratum"),
        _non_negative_size().alias("size"),
    )
    rows = lookup_join(rows, rates, "stratum", "left").withColumn(
        "chance", F.col("size") * F.col("chance_per_word")
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("seed", F.col("doc_id").cast("long")), 12) + 0.5
    ) / float(2**52)
    rank = F.when(
        (F.col("chance") > 0) & (F.col("chance") < 1),
        _log_odds(uniform) - _log_odds(F.col("chance")),
    )
    return rows.withColumn("rank", rank).withColumn(
        "band", F.floor(F.col("rank") * BANDS_PER_UNIT)
    )


def _log_odds(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)
