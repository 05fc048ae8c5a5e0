"""Report CSV files read straight from storage, failing on bad input.

Every file binds its cells by its own header: column order, extra columns and
line ends may differ between files. A missing header, a record whose cell count
differs from the header's, an unknown type, a date not written exactly
yyyy-MM-dd, or a count that is not empty or a 32-bit integer fails the job. The
checks sit in a filter so that column pruning cannot drop them.

Files in storage are read by many tasks each, whatever their size
(``sources.csv_records``). Files given as one row each are split into records
where they are; they can't be larger than a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollstats.functions.csvtext import is_int32_text, optional_int, split_record
from rollstats.functions.timefmt import parse_date_text
from rollstats.schema import MEASURE_CODES, REPORT_HEADERS
from rollstats.sources.csv_records import read_csv_records

# A record runs to the next line break outside double quotes.
_RECORDS = r'(?:\A|\n)((?:[^"\n]++|"[^"]*+")*+)'


def _fail_unless(ok, message: str, text):
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit(message), F.coalesce(text, F.lit("NULL")))))


def _complete(names, file):
    """Whether a file's header names all report columns; fails the job if not."""
    named = F.forall(F.array(*map(F.lit, REPORT_HEADERS)), lambda h: F.array_contains(names, h))
    return _fail_unless(named, "missing report columns in ", file)


def _typed_reports(records: DataFrame) -> DataFrame:
    """Typed rows of data records: _file, _names (the cells of its file's header), _record."""
    rows = records.select("_file", "_names", split_record("_record").alias("_cells")).where(
        _fail_unless(F.size("_cells") == F.size("_names"), "record of another length in ", F.col("_file"))
    )
    text = rows.select(
        *[F.get("_cells", F.array_position("_names", h).cast("int") - 1).alias(c) for h, c in REPORT_HEADERS.items()]
    )
    checked = text.where(
        _fail_unless(F.col("type").isin(list(MEASURE_CODES)), "unknown report type: ", F.col("type"))
        & _fail_unless(parse_date_text("date").isNotNull(), "bad report date: ", F.col("date"))
        & _fail_unless((F.col("number") == "") | is_int32_text(F.col("number")), "bad count: ", F.col("number"))
        & _fail_unless((F.col("number_cumulative") == "") | is_int32_text(F.col("number_cumulative")),
                       "bad cumulative count: ", F.col("number_cumulative"))
    )
    return checked.select(
        parse_date_text("date").alias("date"), "municipality", "province", "type",
        optional_int(F.col("number")).alias("number"),
        optional_int(F.col("number_cumulative")).alias("number_cumulative"),
    )


def reports_from_contents(files: DataFrame, name: str = "file_name", content: str = "content") -> DataFrame:
    """Typed report rows from one row per file: date, municipality, province,
    type, number, number_cumulative. Repeated records are kept; a line end at the
    end of a file starts no record."""
    records = F.regexp_extract_all(F.col(content), F.lit(_RECORDS), F.lit(1))
    split = files.select(F.col(name).alias("_file"), F.col(content).alias("_text"), records.alias("_records"))
    whole = F.length(F.array_join("_records", "\n")) == F.length("_text")
    heads = split.where(_fail_unless(whole, "unbalanced quotes in ", F.col("_file"))).select(
        "_file", "_records", split_record(F.element_at("_records", 1)).alias("_names")
    )
    ends_with_break = F.element_at("_records", -1) == ""
    data = F.slice("_records", F.lit(2), F.greatest(F.lit(0), F.size("_records") - 1 - ends_with_break.cast("int")))
    return _typed_reports(heads.where(_complete(F.col("_names"), F.col("_file"))).select("_file", "_names", F.explode(data).alias("_record")))


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed report rows of all files under ``path``, as from ``reports_from_contents``."""
    records = read_csv_records(spark, path)
    firsts = records.groupBy("file_name").agg(F.min("start").alias("_first"))
    # One condition on both sides of the join, so that no other record is taken for a header.
    names = split_record("record")
    is_header = F.when(F.col("start") > F.col("_first"), F.lit(False)).otherwise(_complete(names, F.col("file_name")))
    heads = records.join(firsts, "file_name").where(is_header).select(F.col("file_name").alias("_file"), "_first", names.alias("_names"))
    # Exploded, not filtered: Spark may move the checks of data records in front of a filter.
    data_record = F.explode(F.when(F.col("start") > F.col("_first"), F.array("record")))
    return _typed_reports(records.join(heads, F.col("file_name") == F.col("_file")).select("_file", "_names", data_record.alias("_record")))
