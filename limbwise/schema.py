"""Column names and declared schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INBOUND = "i"
OUTBOUND = "o"
LEGS = (INBOUND, OUTBOUND)

PROFILE_KEY = ("orbit", "leg")
SAMPLE_KEY = (*PROFILE_KEY, "level")

# Measure columns, in exchange format order. Density uses a separate altitude grid, which may be
# longer or shorter than the temperature grid.
TEMPERATURE_MEASURES = ("alt_temp", "temp", "pressure", "lat", "lon", "lst", "unixtime")
MEASURES = (*TEMPERATURE_MEASURES, "alt_den", "density")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SAMPLES = schema_of(
    orbit=LongType(),
    leg=StringType(),
    level=LongType(),
    **dict.fromkeys(MEASURES, DoubleType()),
)
SAMPLE_COLUMNS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in SAMPLES
)
PROFILE_FILES = schema_of(
    path=StringType(), modified_at=TimestampNTZType(), content=BinaryType()
)
PROFILE_FEED = schema_of(
    delivery_id=LongType(),
    orbit=LongType(),
    leg=StringType(),
    revision=IntegerType(),
    delivered_at=TimestampNTZType(),
    **dict.fromkeys(MEASURES, ArrayType(DoubleType())),
)
SAMPLE_LINES = schema_of(file_name=StringType(), line_no=LongType(), line=StringType())
PROFILE_GEOMETRY = schema_of(
    orbit=LongType(), leg=StringType(), ls=DoubleType(), sza=DoubleType()
)
ORBIT_WINDOWS = schema_of(
    window_id=LongType(), leg=StringType(), centre=LongType(), width=IntegerType()
)
