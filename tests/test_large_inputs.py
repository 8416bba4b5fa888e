"""Tests for the code paths used by large or skewed inputs, triggered on small data by lowering the size thresholds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.operators import candidates, joins, recommenders
from matinee.operators.nearest import dense, sparse, tiles
from matinee.operators.nearest.cells import ceilings, partition
from matinee.sources.tables import materialize
from tests.support import assert_rows_equal, configured, table

SALTING_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}
AQE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}
VECTORS_SCHEMA = "id BIGINT, vec ARRAY<DOUBLE>"


@pytest.fixture(params=[SALTING_CONF, AQE_SKEW_JOIN_CONF], ids=["salting", "adaptive"])
def either_skew_handling(spark, request):
    with configured(
        spark,
        {**request.param, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_skew_handling, how):
    skewed_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = table(
        spark,
        "key BIGINT, value STRING",
        [(7, "a"), (7, "b"), (4, "c"), (None, "d"), (-1, "e")],
    )
    assert_rows_equal(
        joins.lookup_join(skewed_df, lookup_df, "key", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_chained_lookup_joins_evaluate_input_once(spark, either_skew_handling):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = spark.range(100).mapInArrow(count_rows, "id BIGINT")
    for name in ("a", "b", "c"):
        df = joins.lookup_join(df, spark.range(100).withColumn(name, F.col("id")), "id")
    assert len(df.collect()) == row_counter.value == 100


def test_lexical_top_k_is_exact_despite_pruning(spark):
    rng = np.random.default_rng(3)
    matrix = (
        rng.integers(1, 4, (600, 40))
        * (rng.random((600, 40)) < 0.6 / np.arange(1, 41))
        * np.log(np.arange(2, 42))
    )
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    rows = [
        (i, [f"t{term}" for term in np.flatnonzero(row)], row[row > 0].tolist())
        for i, row in enumerate(matrix)
    ]
    vectors_df = materialize(
        table(spark, "id BIGINT, terms ARRAY<STRING>, vec ARRAY<DOUBLE>", rows)
    )
    scores = matrix @ matrix.T - 2 * np.eye(600)
    top_k = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :5]
    expected = [
        (seed, position + 1, neighbor, scores[seed, neighbor])
        for (seed, position), neighbor in np.ndenumerate(top_k)
    ]
    assert_rows_equal(
        tiles.flatten(
            sparse.lexical_neighbors(vectors_df, None, 5), "seed", "other", "sim"
        ),
        expected,
    )


def clustered_vectors(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (
        np.eye(6)[rng.integers(0, 6, count)] + rng.normal(0, 0.15, (count, 6))
    ) * rng.uniform(0.5, 2, (count, 1))


def test_best_matches_is_exact_despite_cell_pruning(spark):
    queries = clustered_vectors(200, 1)
    targets = clustered_vectors(500, 2)
    targets[300:] = targets[0]
    scores = queries @ targets.T
    excluded = (scores > np.quantile(scores, 0.98)) | (np.arange(200)[:, None] == 0) & (
        np.arange(500) > 2
    )
    queries_df, targets_df = (
        materialize(table(spark, VECTORS_SCHEMA, list(enumerate(side.tolist()))))
        for side in (queries, targets)
    )
    results = (
        dense.DenseIndex.of(targets_df)
        .best_matches(
            queries_df,
            k=7,
            excluded=table(
                spark,
                "id BIGINT, target_id BIGINT",
                [tuple(pair) for pair in np.argwhere(excluded)],
            ),
        )
        .collect()
    )
    assert len(results) == 200
    for query_id, neighbors, actual_scores in results:
        assert not any(excluded[query_id, target_id] for target_id in neighbors)
        expected_scores = sorted(scores[query_id, ~excluded[query_id]], reverse=True)[
            :7
        ]
        assert actual_scores == pytest.approx(expected_scores)


def test_score_upper_bounds_hold_and_prune_most_cells(spark):
    queries = clustered_vectors(300, 4)
    targets = clustered_vectors(600, 5)
    cells, assignments_df = partition(
        materialize(table(spark, VECTORS_SCHEMA, list(enumerate(targets.tolist())))),
        lambda _: 24,
    )
    cell_ids = [
        cell for _, cell in sorted(assignments_df.select("id", "cell").collect())
    ]
    upper_bounds = ceilings(queries, cells)
    scores = queries @ targets.T
    assert np.all(scores <= upper_bounds[:, cell_ids])
    assert np.mean(upper_bounds < np.sort(scores, axis=1)[:, [-5]]) > 0.6
