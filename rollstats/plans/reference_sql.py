"""Reference SQL for the batch jobs, for tests against an independent engine.

Each constant is DuckDB SQL over views named like the stored tables
(``case_reports``, ``stat_exports``, ...) and states what the job of the same
name returns. The window statistics are written the plain way, by joining
every daily row to the window ends it falls in, which is independent of the
window-frame plan the jobs use. Integer ``//`` truncates toward zero like
Spark's ``div``; sums are widened to HUGEINT before squaring.
"""

from __future__ import annotations

MEASURE_TYPES = (("hospital_admissions", "Ziekenhuisopname"), ("cases", "Totaal"), ("deaths", "Overleden"))


def _sums(prefix: str = "") -> str:
    return ",\n    ".join(
        f"SUM(CASE WHEN {prefix}type = '{code}' THEN COALESCE({prefix}number, 0) ELSE 0 END)::BIGINT AS {m}"
        for m, code in MEASURE_TYPES
    )


def _moments(n: str = "COUNT(*)") -> str:
    parts = []
    for m, _ in MEASURE_TYPES:
        parts.append(
            f"arg_max({m}, date) AS {m},\n"
            f"    (SUM({m}) // {n})::BIGINT AS {m}_avg,\n"
            f"    (FLOOR(SQRT(({n} * SUM({m}::HUGEINT * {m}) - SUM({m})::HUGEINT * SUM({m}))::DOUBLE))::BIGINT"
            f" // {n})::BIGINT AS {m}_stddev"
        )
    return ",\n    ".join(parts)


# One row per municipality key and date with summed measures and the smallest province.
DAILY_TOTALS_SQL = f"""
SELECT COALESCE(municipality, '') AS municipality, date, MIN(COALESCE(province, '')) AS province,
    {_sums()}
FROM case_reports GROUP BY 1, 2
"""


def _rolling(daily_sql: str, keys: str, carry: str, size: int, where: str = "") -> str:
    carry_sel = f"arg_max({carry}, date) AS {carry}, " if carry else ""
    return f"""
WITH daily AS ({daily_sql}),
windowed AS (SELECT *, date + k::INT AS window_end FROM daily, range({size}) t(k) {where})
SELECT window_end, MAX(date) AS date, {keys + ', ' if keys else ''}{carry_sel}COUNT(*) AS n_days,
    {_moments()}
FROM windowed GROUP BY window_end{', ' + keys if keys else ''}
"""


# Sliding 7-day windows per municipality.
ROLLING_STATISTICS_SQL = _rolling(DAILY_TOTALS_SQL, "municipality", "province", 7)

# Sliding 14-day windows per municipality.
FORTNIGHT_ROLLING_STATISTICS_SQL = _rolling(DAILY_TOTALS_SQL, "municipality", "province", 14)

# Tumbling 7-day windows ending on days whose day number since 1970-01-01 is a multiple of 7.
WEEKLY_STATISTICS_SQL = _rolling(
    DAILY_TOTALS_SQL, "municipality", "province", 7,
    where="WHERE ((date + k::INT) - DATE '1970-01-01') % 7 = 0",
)

# Daily totals per province, each row's own province.
PROVINCE_DAILY_TOTALS_SQL = f"""
SELECT COALESCE(province, '') AS province, date,
    {_sums()}
FROM case_reports GROUP BY 1, 2
"""

PROVINCE_ROLLING_STATISTICS_SQL = _rolling(PROVINCE_DAILY_TOTALS_SQL, "province", "", 7)

# National daily totals with the number of distinct municipality keys.
NATIONAL_DAILY_TOTALS_SQL = f"""
SELECT date,
    {_sums()},
    COUNT(DISTINCT COALESCE(municipality, '')) AS n_municipalities
FROM case_reports GROUP BY date
"""

NATIONAL_ROLLING_STATISTICS_SQL = _rolling(
    f"SELECT date, hospital_admissions, cases, deaths FROM ({NATIONAL_DAILY_TOTALS_SQL})", "", "", 7
)

# Latest daily row per municipality.
LATEST_PER_MUNICIPALITY_SQL = f"""
WITH daily AS ({DAILY_TOTALS_SQL})
SELECT municipality, MAX(date) AS date, arg_max(province, date) AS province,
    arg_max(hospital_admissions, date) AS hospital_admissions, arg_max(cases, date) AS cases,
    arg_max(deaths, date) AS deaths
FROM daily GROUP BY municipality
"""

# Whole-history summary per municipality.
MUNICIPALITY_SUMMARY_SQL = f"""
WITH daily AS ({DAILY_TOTALS_SQL})
SELECT municipality, MIN(date) AS first_date, MAX(date) AS last_date, arg_max(province, date) AS province,
    COUNT(*) AS n_days,
    {_moments()}
FROM daily GROUP BY municipality
"""

# Trailing 7-day statistics on each present date: the window rows whose end is their date.
TRAILING_STATISTICS_SQL = f"""
WITH r AS ({ROLLING_STATISTICS_SQL})
SELECT municipality, date, province, n_days, hospital_admissions, hospital_admissions_avg,
    hospital_admissions_stddev, cases, cases_avg, cases_stddev, deaths, deaths_avg, deaths_stddev
FROM r WHERE window_end = date
"""

LATEST_STATISTICS_SQL = f"""
WITH t AS ({TRAILING_STATISTICS_SQL})
SELECT * FROM t WHERE (municipality, date) IN (SELECT (municipality, MAX(date)) FROM t GROUP BY municipality)
"""

# Window with the greatest truncated mean of cases per municipality, earliest end on ties.
PEAK_WINDOWS_SQL = f"""
WITH r AS ({ROLLING_STATISTICS_SQL}),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY municipality ORDER BY cases_avg DESC, window_end) AS rn FROM r)
SELECT municipality, window_end, date, n_days, cases, cases_avg, cases_stddev FROM ranked WHERE rn = 1
"""

STATISTICS_LONG_FORM_SQL = f"""
WITH r AS ({ROLLING_STATISTICS_SQL})
SELECT window_end, date, municipality, province, n_days, 'hospital_admissions' AS measure,
    hospital_admissions AS current, hospital_admissions_avg AS avg, hospital_admissions_stddev AS stddev FROM r
UNION ALL
SELECT window_end, date, municipality, province, n_days, 'cases', cases, cases_avg, cases_stddev FROM r
UNION ALL
SELECT window_end, date, municipality, province, n_days, 'deaths', deaths, deaths_avg, deaths_stddev FROM r
"""

# Statistics that rows published from December 2020 on revised.
STATISTICS_REVISIONS_SQL = f"""
WITH new AS ({STATISTICS_LONG_FORM_SQL}),
old AS ({STATISTICS_LONG_FORM_SQL.replace("FROM case_reports", "FROM (FROM case_reports WHERE published_at < TIMESTAMPTZ '2020-12-01 00:00:00+00')")})
SELECT municipality, window_end, measure, old.current AS old_current, new.current AS new_current,
    old.avg AS old_avg, new.avg AS new_avg, old.stddev AS old_stddev, new.stddev AS new_stddev
FROM old JOIN new USING (municipality, window_end, measure)
WHERE (old.current, old.avg, old.stddev) IS DISTINCT FROM (new.current, new.avg, new.stddev)
"""

# Ten greatest increases of the trailing mean of cases per date.
RISING_MUNICIPALITIES_SQL = f"""
WITH t AS ({TRAILING_STATISTICS_SQL}),
rise AS (
    SELECT now.date, now.municipality, now.cases_avg, old.cases_avg AS previous_avg, now.cases_avg - old.cases_avg AS increase
    FROM t now JOIN t old ON now.municipality = old.municipality AND old.date = now.date - 7
    WHERE now.cases_avg > old.cases_avg
)
SELECT date, ROW_NUMBER() OVER (PARTITION BY date ORDER BY increase DESC, municipality)::INT AS rank,
    municipality, cases_avg, previous_avg, increase
FROM rise QUALIFY rank <= 10
"""

# Every row with every window that it misses, under every delay.
WATERMARK_DELAY_REPORT_SQL = """
WITH marks AS (
    SELECT published_at, MAX(MAX(date)) OVER (ORDER BY published_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM case_reports GROUP BY 1
),
placed AS (
    SELECT r.rowid AS id, COALESCE(municipality, '') AS municipality, date + k::INT AS window_end, COALESCE(seen - (date + k::INT), 0) AS late
    FROM (SELECT *, ROW_NUMBER() OVER () AS rowid FROM case_reports) r JOIN marks USING (published_at), range(7) t(k)
),
delays AS (SELECT UNNEST(RANGE(GREATEST(0, COALESCE(MAX(late), 0)) + 1))::INT AS delay_days FROM placed),
missed AS (
    SELECT delay_days, COUNT(DISTINCT id) AS late_rows, COUNT(*) AS missed_windows
    FROM delays JOIN placed ON late > delay_days GROUP BY 1
),
windows AS (SELECT municipality, window_end, MAX(late) AS last, MIN(late) AS first FROM placed GROUP BY 1, 2),
held AS (
    SELECT delay_days, COUNT(*) AS incomplete_windows, COUNT(*) FILTER (first > delay_days) AS lost_windows
    FROM delays JOIN windows ON last > delay_days GROUP BY 1
)
SELECT delay_days, COALESCE(late_rows, 0) AS late_rows, COALESCE(missed_windows, 0) AS missed_windows,
    COALESCE(incomplete_windows, 0) AS incomplete_windows, COALESCE(lost_windows, 0) AS lost_windows
FROM delays LEFT JOIN missed USING (delay_days) LEFT JOIN held USING (delay_days)
"""

PROVINCE_CONFLICTS_SQL = """
SELECT COALESCE(municipality, '') AS municipality, COUNT(DISTINCT province)::INT AS n_provinces,
    list_sort(list_distinct(list(province) FILTER (WHERE province IS NOT NULL))) AS provinces,
    COUNT(*) AS n_rows
FROM case_reports GROUP BY 1 HAVING COUNT(DISTINCT province) >= 2
"""

DUPLICATE_REPORTS_SQL = """
SELECT date, municipality, province, type, number, number_cumulative, COUNT(*) AS copies,
    MIN(published_at) AS first_published, MAX(published_at) AS last_published
FROM case_reports GROUP BY ALL HAVING COUNT(*) >= 2
"""

SERIES_GAPS_SQL = f"""
WITH daily AS ({DAILY_TOTALS_SQL}),
n AS (SELECT municipality, date, LEAD(date) OVER (PARTITION BY municipality ORDER BY date) AS nxt FROM daily)
SELECT municipality, date + 1 AS gap_start, nxt - 1 AS gap_end, (nxt - date - 1)::INT AS gap_days
FROM n WHERE nxt - date > 1
"""

# Report date of an export: the UTC instant text moved to +02:00.
_REPORT_DATE = "CAST(CAST(strptime(\"Date\", '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) + INTERVAL 2 HOUR AS DATE)"

STATISTICS_READBACK_SQL = f"""
SELECT {_REPORT_DATE} AS date, COALESCE("Municipality", '') AS municipality, COALESCE("Province", '') AS province,
    "HospitalAdmissions" AS hospital_admissions, "HospitalAdmissionsAvg" AS hospital_admissions_avg,
    "HospitalAdmissionsStdDev" AS hospital_admissions_stddev, "Cases" AS cases, "CasesAvg" AS cases_avg,
    "CasesStdDev" AS cases_stddev, "Deaths" AS deaths, "DeathsAvg" AS deaths_avg, "DeathsStdDev" AS deaths_stddev
FROM stat_exports
"""

MUNICIPALITY_LEVELS_SQL = """
SELECT municipality, (ROW_NUMBER() OVER (ORDER BY municipality))::INT AS level
FROM (SELECT DISTINCT COALESCE("Municipality", '') AS municipality FROM stat_exports)
"""

TREND_LONG_FORM_SQL = f"""
WITH kept AS (
  SELECT {_REPORT_DATE} AS date, * EXCLUDE ("Date") FROM stat_exports
  WHERE "Municipality" IN ('Veldhaven', 'Oosterbrug', 'Kwelderum')
)
SELECT date, "Municipality", "Province", "HospitalAdmissions", "HospitalAdmissionsAvg", "HospitalAdmissionsStdDev",
    "CasesStdDev", "Deaths", "DeathsAvg", "DeathsStdDev", 'Cases' AS "Measurement", "Cases" AS "Value"
FROM kept WHERE date >= DATE '2020-07-01'
UNION ALL
SELECT date, "Municipality", "Province", "HospitalAdmissions", "HospitalAdmissionsAvg", "HospitalAdmissionsStdDev",
    "CasesStdDev", "Deaths", "DeathsAvg", "DeathsStdDev", 'CasesAvg', "CasesAvg"
FROM kept WHERE date >= DATE '2020-07-01'
"""

# Export text of a report date: its midnight at +02:00 printed in UTC.
_INSTANT_TEXT = "strftime(CAST(date AS TIMESTAMP) - INTERVAL 2 HOUR, '%Y-%m-%dT%H:%M:%S.000Z')"

DAILY_TOTALS_EXPORT_SQL = f"""
WITH daily AS ({DAILY_TOTALS_SQL})
SELECT {_INSTANT_TEXT} AS "Date", municipality AS "Municipality", province AS "Province",
    CAST(hospital_admissions AS VARCHAR) AS "HospitalAdmissions", CAST(cases AS VARCHAR) AS "Cases",
    CAST(deaths AS VARCHAR) AS "Deaths"
FROM daily
"""

STATISTICS_EXPORT_SQL = f"""
WITH r AS ({ROLLING_STATISTICS_SQL})
SELECT {_INSTANT_TEXT} AS "Date", municipality AS "Municipality", province AS "Province",
    CAST(hospital_admissions AS VARCHAR) AS "HospitalAdmissions",
    CAST(hospital_admissions_avg AS VARCHAR) AS "HospitalAdmissionsAvg",
    CAST(hospital_admissions_stddev AS VARCHAR) AS "HospitalAdmissionsStdDev",
    CAST(cases AS VARCHAR) AS "Cases", CAST(cases_avg AS VARCHAR) AS "CasesAvg",
    CAST(cases_stddev AS VARCHAR) AS "CasesStdDev",
    CAST(deaths AS VARCHAR) AS "Deaths", CAST(deaths_avg AS VARCHAR) AS "DeathsAvg",
    CAST(deaths_stddev AS VARCHAR) AS "DeathsStdDev"
FROM r
"""

# Every batch job with reference SQL, by job name.
REFERENCE_SQL = {
    "daily_totals": DAILY_TOTALS_SQL,
    "latest_per_municipality": LATEST_PER_MUNICIPALITY_SQL,
    "municipality_summary": MUNICIPALITY_SUMMARY_SQL,
    "municipality_levels": MUNICIPALITY_LEVELS_SQL,
    "rolling_statistics": ROLLING_STATISTICS_SQL,
    "fortnight_rolling_statistics": FORTNIGHT_ROLLING_STATISTICS_SQL,
    "weekly_statistics": WEEKLY_STATISTICS_SQL,
    "province_daily_totals": PROVINCE_DAILY_TOTALS_SQL,
    "province_rolling_statistics": PROVINCE_ROLLING_STATISTICS_SQL,
    "national_daily_totals": NATIONAL_DAILY_TOTALS_SQL,
    "national_rolling_statistics": NATIONAL_ROLLING_STATISTICS_SQL,
    "trailing_statistics": TRAILING_STATISTICS_SQL,
    "latest_statistics": LATEST_STATISTICS_SQL,
    "peak_windows": PEAK_WINDOWS_SQL,
    "statistics_long_form": STATISTICS_LONG_FORM_SQL,
    "statistics_revisions": STATISTICS_REVISIONS_SQL,
    "rising_municipalities": RISING_MUNICIPALITIES_SQL,
    "watermark_delay_report": WATERMARK_DELAY_REPORT_SQL,
    "province_conflicts": PROVINCE_CONFLICTS_SQL,
    "duplicate_reports": DUPLICATE_REPORTS_SQL,
    "series_gaps": SERIES_GAPS_SQL,
    "statistics_readback": STATISTICS_READBACK_SQL,
    "trend_long_form": TREND_LONG_FORM_SQL,
    "daily_totals_export": DAILY_TOTALS_EXPORT_SQL,
    "statistics_export": STATISTICS_EXPORT_SQL,
}
