"""Mapping codes to labels with a fallback."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather element codes and their readable labels.
MEASURE_LABELS = {
    "TMAX": "maximum temperature",
    "TMIN": "minimum temperature",
    "PRCP": "precipitation",
    "SNOW": "snowfall",
    "SNWD": "snow depth",
}
UNKNOWN = "Unknown"


def recode(code: Column | str, mapping: dict[str, str], default: str = UNKNOWN) -> Column:
    """Look ``code`` up in a literal map by exact equality; ``default`` for anything else."""
    c = F.col(code) if isinstance(code, str) else code
    lookup = F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, c), F.lit(default))


def age_band(age: Column) -> Column:
    """The ten-year band of an age, such as '30-39'; impossible and unknown ages apart."""
    low = (F.floor(age / 10) * 10).cast("int")
    band = F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string"))
    return (F.when(age.isNull(), "unknown").when(age.between(1, 120), band)
            .otherwise("impossible"))
