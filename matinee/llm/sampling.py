"""Size-limited stratified sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.joins import lookup_join
from matinee.operators.ranking import top_k_per_group
from matinee.sources.tables import materialize


def sample_per_label(df: DataFrame, label_col: str, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows per label, those with the lowest ``doc_id`` hashes, along with their ``rank``.

    Rows are prefiltered by a hash threshold, so only about twice the sample size needs to be sorted.
    """
    fractions = materialize(
        df.groupBy(label_col).agg(
            ((2 * sample_size + 50) / F.count("*")).alias("share")
        )
    )
    candidates = lookup_join(df, fractions, label_col).filter(
        F.xxhash64("doc_id") / 2.0**64 + 0.5 <= F.col("share")
    )
    return top_k_per_group(
        candidates.drop("share"), [label_col], [F.xxhash64("doc_id")], sample_size
    )
