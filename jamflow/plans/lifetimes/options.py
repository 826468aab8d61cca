"""Lifetime options shared by the one-shot, block-wise and streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType, VariantType

from jamflow.operators.columns import select_columns
from jamflow.operators.inference import (
    aggregate_type_flags,
    merge_type_flags,
    cast_variant_columns,
)
from jamflow.operators.lifetimes import merge_lifetimes, reduce_lifetimes
from jamflow.schemas import (
    ENDPOINTS,
    JAM_TYPES,
    LIFETIME_KEYS,
    TIME_BOUNDS,
    build_jam_schema,
)
from jamflow.sources.snapshots import FILE_ORDER, flatten_sightings, read_jam_lines

# Columns available on every lifetime, and reserved names that cannot be used as keys.
_BUILT_IN_KEYS = {"uuid", "tiempo"}
_RESERVED_COLUMNS = (
    "line",
    "skipped",
    "kinds",
    "origin",
    *FILE_ORDER,
    *TIME_BOUNDS,
    *ENDPOINTS,
)


@dataclass(frozen=True)
class LifetimeOptions:
    """The jam ``keys`` to select, spelled as in the source files, and how to parse capture times.

    ``keys`` may include ``tiempo``, the time of the first sighting, and keys of unknown type, whose
    type is inferred from their values. Duplicate or reserved keys raise ValueError. With
    ``strict``, a type mismatch or unparseable timestamp fails the job instead of becoming null.
    """

    keys: tuple[str, ...] = LIFETIME_KEYS
    time_format: str | None = None
    strict: bool = False

    def __post_init__(self) -> None:
        used_names = [
            name.lower()
            for name in (
                *self.keys,
                *(_BUILT_IN_KEYS - set(self.keys)),
                *_RESERVED_COLUMNS,
            )
        ]
        if invalid_keys := [
            key for key in self.keys if used_names.count(key.lower()) > 1
        ]:
            raise ValueError(
                f"Repeated or reserved, so not available: {', '.join(invalid_keys)}"
            )

    def identity(self) -> tuple:
        """Return the options that must match for lifetimes from two runs to be merged."""
        return self.keys, self.time_format

    def header(self) -> list[str]:
        """Return the column names of the output table."""
        return [*self.keys, *TIME_BOUNDS, *ENDPOINTS]

    def fields(self) -> StructType:
        """Return the read schema for a jam, excluding its polyline."""
        if self.keys == LIFETIME_KEYS:
            return build_jam_schema(self.keys)
        variant_fields = (StructField(key, VariantType()) for key in self._untyped())
        return StructType([*build_jam_schema(["uuid"]), *variant_fields])

    def parse(self, files: DataFrame) -> DataFrame:
        """Return each file with its ``status`` and parsed ``lines``."""
        return read_jam_lines(files, self.fields(), self.strict)

    def sightings(self, parsed_files: DataFrame) -> DataFrame:
        """Flatten parsed files into one row per sighting."""
        return flatten_sightings(
            parsed_files, self.fields(), self.time_format, self.strict
        )

    def reduce(
        self, sightings: DataFrame, keys: Sequence[str] = ("uuid",)
    ) -> DataFrame:
        """Aggregate sightings into lifetimes, leaving variant columns uncast."""
        type_flag_aggs = (
            {"kinds": aggregate_type_flags(self._untyped())} if self._untyped() else {}
        )
        return reduce_lifetimes(sightings, FILE_ORDER, keys, **type_flag_aggs)

    def merge(self, partials: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Merge partial aggregates from :meth:`reduce` into one row per jam."""
        type_flag_aggs = (
            {"kinds": merge_type_flags(self._untyped())} if self._untyped() else {}
        )
        return merge_lifetimes(partials, order_by, **type_flag_aggs)

    def finish(self, lifetimes: DataFrame, require_keys: bool = True) -> DataFrame:
        """Cast variant columns and select the output columns. Fail if no jam has a required key."""
        if untyped_keys := self._untyped():
            lifetimes = cast_variant_columns(
                lifetimes, untyped_keys, JAM_TYPES, self.strict, require_keys
            )
        return select_columns(
            lifetimes.withColumn("tiempo", col("tiempo_min")), self.header()
        )

    def _untyped(self) -> list[str]:
        custom_keys = () if self.keys == LIFETIME_KEYS else self.keys
        return [key for key in custom_keys if key not in _BUILT_IN_KEYS]
