"""Fixed record layout of the energy design data and the stored table schemas."""

from pyspark.sql import types as T

# Field names in the order they appear on a landed line.
FILE_ORDER = ["X1", "X2", "X3", "X4", "X5", "X6", "X7", "X8", "Y1", "Y2"]

# Field order of feature vectors and centroids.
VECTOR_ORDER = ["X2", "X3", "X4", "X7", "X8", "X1", "X5", "X6", "Y1", "Y2"]

# Column groups of the stored point table.
AREA = ["X2", "X3", "X4", "X7", "X8"]
PROPERTY = ["X1", "X5", "X6", "Y1", "Y2"]
GROUPS = {"Area": AREA, "Property": PROPERTY}

# The eight design attributes (everything but the two loads), in vector order.
DESIGN_ORDER = ["X2", "X3", "X4", "X7", "X8", "X1", "X5", "X6"]

WIDTH = len(VECTOR_ORDER)


def group_of(field: str) -> str:
    """Name of the column group that stores ``field``."""
    for name, fields in GROUPS.items():
        if field in fields:
            return name
    raise KeyError(field)


LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

CENTROID_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("centroid", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.LongType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("iteration", T.IntegerType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("centroid", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.LongType()),
        T.StructField("stored_at", T.TimestampType()),
    ]
)

FIT_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("centroid", T.ArrayType(T.DoubleType())),
        T.StructField("iterations", T.IntegerType()),
        T.StructField("converged", T.BooleanType()),
    ]
)
