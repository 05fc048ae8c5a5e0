"""Column names, measure codes and fixed schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Measure codes of the report type column and the measure column each one feeds.
MEASURE_CODES = {
    "Totaal": "cases",
    "Ziekenhuisopname": "hospital_admissions",
    "Overleden": "deaths",
}

# Output order of the measures, as in every exported statistics file:
# hospital admissions, cases, deaths.
MEASURES = ("hospital_admissions", "cases", "deaths")

# CSV header names of the exported measures, in the same order as MEASURES.
EXPORT_MEASURE_NAMES = {
    "hospital_admissions": "HospitalAdmissions",
    "cases": "Cases",
    "deaths": "Deaths",
}

# Header names of a raw report CSV file and the typed columns they bind to.
REPORT_HEADERS = {
    "Datum": "date",
    "Gemeentenaam": "municipality",
    "Provincienaam": "province",
    "Type": "type",
    "Aantal": "number",
    "AantalCumulatief": "number_cumulative",
}

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("number_cumulative", T.IntegerType()),
        T.StructField("municipality_code", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)


def statistics_export_columns() -> list[str]:
    """The 12 header names of a statistics export, in file order."""
    cols = ["Date", "Municipality", "Province"]
    for m in MEASURES:
        name = EXPORT_MEASURE_NAMES[m]
        cols += [name, f"{name}Avg", f"{name}StdDev"]
    return cols


def daily_export_columns() -> list[str]:
    """The 6 header names of a daily totals export, in file order."""
    return ["Date", "Municipality", "Province"] + [EXPORT_MEASURE_NAMES[m] for m in MEASURES]


STATISTICS_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c in ("Date", "Municipality", "Province") else T.LongType())
        for c in statistics_export_columns()
    ]
)


def statistics_columns(key: str = "municipality", carry: tuple[str, ...] = ("province",)) -> list[str]:
    """Column order of a rolling statistics table keyed by ``key``."""
    cols = ["window_end", "date", key, *carry, "n_days"]
    for m in MEASURES:
        cols += [m, f"{m}_avg", f"{m}_stddev"]
    return cols
