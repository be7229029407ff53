"""Starting centroids of several random seeds share their passes."""

from centroidal.operators.seeding import oversampled, oversampled_sets


def test_starts_drawn_together_equal_single_ones(spark):
    points = spark.range(400).selectExpr("id AS row_id", "array(double(id % 20), double(id div 20)) AS features")
    together = oversampled_sets(points, 3, [7, 8])
    assert together == {seed: oversampled(points, 3, seed) for seed in (7, 8)}
    assert together[7] != together[8]
