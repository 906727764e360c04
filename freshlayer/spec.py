"""Table layouts of the variant-call layers and the rules that bind them.

Every layer is a flat table of nullable columns:

* RAW  -- append-only history of every delivered row, text as delivered, plus the
  load time ``fecha_copia``.
* INT  -- typed current state (``pos`` long, ``qual`` double) plus lineage.
* FINAL -- INT's columns, one row per business key, rebuilt on every run.
* LOGS -- one audit row per run.

The business key is ``(id, muestra, resultado)`` and the version column is the load
time ``fecha_copia``.  Operators take a :class:`TableSpec`, so the same code serves
another schema and key; :data:`VARIANT_CALLS` is the preset for the layers above.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns of a delivered source CSV, in the order the history table stores them.
SOURCE_COLUMNS = (
    "chrom", "pos", "id", "ref", "alt", "qual", "filter", "info", "format",
    "muestra", "valor", "origen", "resultado",
)

# RAW column order: the source columns with the load time placed 13th.
RAW_COLUMNS = (
    "chrom", "pos", "id", "ref", "alt", "qual", "filter", "info", "format",
    "muestra", "valor", "origen", "fecha_copia", "resultado",
)

LINEAGE_COLUMNS = ("ingestion_id", "source_file")
INT_COLUMNS = RAW_COLUMNS + LINEAGE_COLUMNS

KEY = ("id", "muestra", "resultado")
VERSION = "fecha_copia"

# Missing-value markers of the delivery reader: a field equal to one of them
# (exact, case-sensitive, untrimmed, quoted or not) is read as NULL.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Columns a delivery may carry besides the expected ones; it is overwritten on load.
TOLERATED_EXTRA_COLUMNS = ("fecha_copia",)

# Run-log statuses; a run that failed before archiving logs a path ending in this suffix.
STATUS_SUCCESS = "SUCCESS"
STATUS_ERROR = "ERROR"
MISSING_ARCHIVE_SUFFIX = "/N/A"

# Typed columns of INT: name -> Spark SQL type.
TYPED_COLUMNS = {"pos": "bigint", "qual": "double"}


def _struct(names, types=None) -> T.StructType:
    types = types or {}
    return T.StructType([T.StructField(n, types.get(n, T.StringType()), True) for n in names])


RAW_SCHEMA = _struct(RAW_COLUMNS, {"fecha_copia": T.TimestampType()})
INT_SCHEMA = _struct(
    INT_COLUMNS,
    {"pos": T.LongType(), "qual": T.DoubleType(), "fecha_copia": T.TimestampType()},
)
# RAW's columns with the numbers typed, as the deduplicated history holds them.
TYPED_RAW_SCHEMA = _struct(
    RAW_COLUMNS,
    {"pos": T.LongType(), "qual": T.DoubleType(), "fecha_copia": T.TimestampType()},
)
LOG_COLUMNS = (
    "fecha_proceso", "ingestion_id", "filas_raw", "total_filas_tabla_unificado",
    "filas_duplicadas_removidas", "ruta_gcs", "archivo", "status", "error",
)
LOG_SCHEMA = _struct(
    LOG_COLUMNS,
    {
        "fecha_proceso": T.TimestampType(),
        "filas_raw": T.LongType(),
        "total_filas_tabla_unificado": T.LongType(),
        "filas_duplicadas_removidas": T.LongType(),
    },
)
STAGED_COLUMNS = ("delivery", "line_no") + SOURCE_COLUMNS + ("fecha_copia",)
STAGED_SCHEMA = _struct(STAGED_COLUMNS, {"line_no": T.LongType()})
LANDED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("modification_time", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
    T.StructField("content", T.BinaryType(), True),
])


@dataclass(frozen=True)
class TableSpec:
    """Columns, key, version and typing rules of one keyed, versioned table.

    ``columns`` is the stored column order of the history table; ``typed`` maps
    the text columns that the current state stores typed to their SQL type;
    ``lineage`` are the columns the current state adds after ``columns``.
    """

    columns: tuple[str, ...]
    key: tuple[str, ...]
    version: str
    typed: dict[str, str] = field(default_factory=dict)
    lineage: tuple[str, ...] = ()

    @property
    def state_columns(self) -> tuple[str, ...]:
        return self.columns + self.lineage

    @property
    def non_key_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.key)

    @property
    def tie_break_columns(self) -> tuple[str, ...]:
        """Columns that order rows sharing a key and a version, in table order."""
        return tuple(c for c in self.columns if c != self.version)


VARIANT_CALLS = TableSpec(
    columns=RAW_COLUMNS,
    key=KEY,
    version=VERSION,
    typed=dict(TYPED_COLUMNS),
    lineage=LINEAGE_COLUMNS,
)
