"""Column expressions for trip grouping dimensions and their code labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.domains import CODES, ENDPOINT_COLUMNS

_DATE_PARTS = {"weekday": F.weekday, "month": F.month}


def get_dimension_code(dimension: str) -> Column:
    """Return a trip's code for `dimension`: weekday (Monday is 0), user_type, age_range or month."""
    if dimension not in CODES:
        raise ValueError(
            f"Unknown dimension {dimension!r}; choose from {', '.join(CODES)}"
        )
    return (
        _DATE_PARTS[dimension]("trip_date")
        if dimension in _DATE_PARTS
        else F.col(dimension)
    )


def explode_dimension_codes(dimensions: Iterable[str]) -> Column:
    """Explode each trip into one (dimension, code) row per dimension."""
    pairs = [
        F.struct(
            F.lit(dimension).alias("dimension"),
            get_dimension_code(dimension).alias("code"),
        )
        for dimension in dimensions
    ]
    return F.inline(F.array(*pairs))


def get_endpoint_station(endpoint: str) -> Column:
    """Return the station column for a trip endpoint: origin or destination."""
    if endpoint not in ENDPOINT_COLUMNS:
        raise ValueError(
            f"Unknown endpoint {endpoint!r}; choose from {', '.join(ENDPOINT_COLUMNS)}"
        )
    return F.col(ENDPOINT_COLUMNS[endpoint])


def is_round_trip() -> Column:
    """Return whether a trip starts and ends at the same station."""
    return F.col("start_station") == F.col("end_station")


def is_in_code_range(code: Column, code_range: range) -> Column:
    """Return whether `code` falls within a contiguous range of codes."""
    return code.between(code_range[0], code_range[-1])


def map_code_to_label(code: Column, labels: Mapping[int, str]) -> Column:
    """Look up the label for `code`, returning null if it is unmapped."""
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.try_element_at(label_map, code)
