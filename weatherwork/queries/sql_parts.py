"""DuckDB SQL fragments shared across queries."""

from itertools import pairwise


def parse_double(expr: str) -> str:
    """Return SQL that parses a plain decimal string as a finite double, or null if invalid."""
    parsed = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    matches_format = f"regexp_full_match({expr}, ' *[+-]?[0-9]+([.][0-9]+)? *')"
    return f"CASE WHEN {matches_format} AND isfinite({parsed}) THEN {parsed} END"


def parse_integer(expr: str) -> str:
    """Return SQL that parses optionally signed digits as a 32-bit integer, or null if invalid."""
    matches_format = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {matches_format} THEN TRY_CAST(trim({expr}, ' ') AS INTEGER) END"


def parse_compact_date(expr: str) -> str:
    """Return SQL that parses a YYYYMMDD string as a date, or null if invalid."""
    matches_format = f"regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001'"
    return f"CASE WHEN {matches_format} THEN try_strptime({expr}, '%Y%m%d')::DATE END"


def rgb_columns(expr: str, **stops: float) -> str:
    """Return SQL for columns r, g and b from ascending black, red, green or blue color stops."""
    channel_exprs = []
    for channel in ("red", "green", "blue"):
        intensity = {color: 255 * (color == channel) for color in stops}
        ramp_terms = "".join(
            f" + {intensity[end] - intensity[start]} * least(1, greatest(0,"
            f" ({expr} - {stops[start]}) / {stops[end] - stops[start]}))"
            for start, end in pairwise(stops)
        )
        interpolated = f"({intensity[next(iter(stops))]}{ramp_terms})::DOUBLE"
        channel_exprs.append(
            f"CASE WHEN {expr} IS NOT NULL THEN {interpolated} END AS {channel[0]}"
        )
    return ", ".join(channel_exprs)


def grid_cell_columns(cell_degrees: int) -> str:
    """Return SQL that bins coordinates into the grid columns cell_lat and cell_lon."""
    return ", ".join(
        f"(floor({axis} / {cell_degrees}) * {cell_degrees})::INTEGER AS cell_{axis}"
        for axis in ("lat", "lon")
    )


def valid_readings(*measures: str) -> str:
    """Return a subquery for readings of `measures` with a non-null station ID, date and value."""
    return f"""(
        SELECT * FROM observations
        WHERE measure IN ({", ".join(map(repr, measures))})
          AND sid IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL)"""


def current_readings(*measures: str) -> str:
    """Return a subquery for the latest valid reading per station, date and measure.

    Ties are broken by the highest value.
    """
    return f"""(
        SELECT DISTINCT ON (sid, date, measure) * FROM {valid_readings(*measures)}
        ORDER BY received_at DESC, value DESC)"""


def high_low_pairs(readings: str) -> str:
    """Return a subquery joining every TMAX to every TMIN with the same station and date."""
    return f"""(
        SELECT sid, date, h.value AS tmax, l.value AS tmin,
               (h.value + l.value) / 20 * 1.8 + 32 AS tave
        FROM {readings} h JOIN {readings} l USING (sid, date)
        WHERE h.measure = 'TMAX' AND l.measure = 'TMIN')"""


def station_means(readings: str) -> str:
    """Return a subquery for each station's mean temperature over its TMAX/TMIN pairs."""
    return (
        f"(SELECT sid, avg(tave) AS tave FROM {high_low_pairs(readings)} GROUP BY sid)"
    )


def seasonal_curves(
    relation: str, group_keys: str, position: str = "dayofyear(date)", period: int = 365
) -> str:
    """Return a subquery fitting a harmonic regression per group: n_values, a, b, c, amplitude."""
    return f"""(
        SELECT {group_keys}, n_values, a, b, mean_y - a * mean_u - b * mean_v AS c,
               sqrt(a * a + b * b) AS amplitude
        FROM (
            SELECT {group_keys}, count(*) AS n_values,
                   avg(y) AS mean_y, avg(u) AS mean_u, avg(v) AS mean_v,
                   CASE WHEN count(DISTINCT step % {period}) >= 3
                        THEN var_pop(u) * var_pop(v) - covar_pop(u, v) ** 2 END AS det,
                   (covar_pop(u, y) * var_pop(v) - covar_pop(v, y) * covar_pop(u, v)) / det AS a,
                   (covar_pop(v, y) * var_pop(u) - covar_pop(u, y) * covar_pop(u, v)) / det AS b
            FROM (SELECT {group_keys}, value AS y, {position} AS step,
                         sin(2 * pi() * step / {period}) AS u, cos(2 * pi() * step / {period}) AS v
                  FROM {relation})
            WHERE y IS NOT NULL AND step IS NOT NULL
            GROUP BY {group_keys}))"""


def centroids(zip_codes: str) -> str:
    """Return a subquery for county centroids, computed as the mean of ZIP code coordinates."""
    return f"""(
        SELECT county, state, count(*) AS n_zips, avg(lat) AS lat, avg(lon) AS lon
        FROM {zip_codes} WHERE lat IS NOT NULL GROUP BY county, state)"""


def decade_means(figures: str) -> str:
    """Return a subquery for the mean unemployment rate per series and decade."""
    return f"""(
        SELECT id, (floor(year / 10) * 10)::INTEGER AS decade,
               count(*) AS n_values, avg(value) AS avg_rate
        FROM {figures} WHERE id LIKE '%03' AND year IS NOT NULL AND value IS NOT NULL
        GROUP BY ALL)"""


def peak_decades(figures: str) -> str:
    """Return a subquery for the peak decade of each rate series, choosing the earliest on ties."""
    return f"""(
        SELECT id, min(decade) AS decade, arg_min(avg_rate, decade) AS avg_rate
        FROM (SELECT * FROM {decade_means(figures)}
              QUALIFY avg_rate >= max(avg_rate) OVER (PARTITION BY id) - 1e-9)
        GROUP BY id)"""


def daily_records(is_not_header: str) -> str:
    """Return a subquery that parses daily weather lines and drops malformed rows."""
    return f"""(
        SELECT file_name, line_no, {parse_integer("f[1]")} AS day, {parse_integer("f[2]")} AS doy,
               {parse_integer("f[3]")} AS month, {parse_integer("f[5]")} AS year,
               coalesce({parse_double("f[6]")}, -1) AS precip, coalesce({parse_double("f[7]")}, -1) AS snow,
               {parse_double("f[8]")} AS tave, {parse_double("f[9]")} AS tmax, {parse_double("f[10]")} AS tmin
        FROM (SELECT *, string_split(line, ',') AS f FROM daily_lines WHERE {is_not_header})
        WHERE tave + tmax + tmin + day + doy + month + year IS NOT NULL)"""


def labor_fields(kind: str, is_not_header: str) -> str:
    """Return a subquery that splits labor lines of the given kind on tabs into list column f."""
    return f"""(
        SELECT file_name, line_no, string_split(line, chr(9)) AS f
        FROM labor_lines WHERE kind = '{kind}' AND {is_not_header})"""


def series_records(is_not_header: str) -> str:
    """Return a subquery that parses series lines and drops rows with too few fields."""
    return f"""(
        SELECT trim(f[1], ' ') AS id, trim(f[3], ' ') AS area,
               trim(f[4], ' ') AS measure, trim(f[7], ' ') AS title
        FROM {labor_fields("series", is_not_header)} WHERE len(f) >= 7)"""


CURVE_AT_DATE = "a * sin(2 * pi() * dayofyear(date) / 365) + b * cos(2 * pi() * dayofyear(date) / 365) + c"
AREA_CODE = "substr(id, 4, greatest(length(id) - 5, 0))"
IS_COUNTY_RATE = "id LIKE 'LAUCN%03'"
TITLE_NAMES_COUNTY = "contains(title, county) AND contains(title, state)"

COMPLETE_DAYS = "(SELECT * FROM daily_temps WHERE tave + tmax + tmin IS NOT NULL)"

RAIN_AND_TEMPERATURE_STATS = """
    count(*) FILTER (precip >= 1) AS rainy_days,
    100 * count(*) FILTER (precip >= 1) / nullif(count(*), 0) AS rainy_pct,
    avg(tmax) FILTER (precip >= 1) AS rainy_mean_tmax,
    stddev_pop(tmax) AS std_tmax, stddev_pop(tmin) AS std_tmin, stddev_pop(tave) AS std_tave"""

FIGURES = "(SELECT * REPLACE (trim(id, ' ') AS id) FROM labor_data)"

MONTHLY_FIGURES = f"""(
    SELECT *, TRY_CAST(period[2:] AS INTEGER) AS month FROM {FIGURES}
    WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])') AND value IS NOT NULL)"""

OBSERVATION_RECORDS = f"""(
    SELECT file_name, line_no, nullif(f[1], '') AS sid, {parse_compact_date("f[2]")} AS date,
           nullif(f[3], '') AS measure, {parse_double("f[4]")} AS value
    FROM (SELECT *, string_split(line, ',') AS f FROM observation_lines)
    WHERE trim(line, ' ') <> '')"""

STATION_RECORDS = f"""(
    SELECT file_name, line_no, line[1:11] AS sid, {parse_double("line[13:20]")} AS lat,
           {parse_double("line[22:30]")} AS lon, {parse_double("line[32:37]")} AS elev, line[42:71] AS name
    FROM station_lines WHERE lat IS NOT NULL AND lon IS NOT NULL)"""

DAILY_RECORDS = daily_records("NOT contains(line, 'Day')")

AREA_RECORDS = f"""(
    SELECT trim(f[2], ' ') AS code, trim(f[3], ' ') AS text
    FROM {labor_fields("area", "NOT contains(line, 'area_type')")} WHERE len(f) >= 3)"""

SERIES_RECORDS = series_records("NOT contains(line, 'area_code')")

STATE_RECORDS = f"""(
    SELECT trim(f[1], ' ') AS id, {parse_integer("f[2]")} AS year,
           {parse_integer("trim(f[3], ' ')[2:]")} AS period, {parse_double("f[4]")} AS value
    FROM {labor_fields("state", "NOT contains(line, 'year')")}
    WHERE value + year + period IS NOT NULL)"""

COUNTY_RECORDS = f"""(
    SELECT trim(nullif(f[1], ''), ' ') AS id, {parse_integer("f[2]")} AS year,
           nullif(f[3], '') AS period, {parse_double("f[4]")} AS value
    FROM {labor_fields("county", "line_no <> 1 AND trim(line, ' ') <> ''")})"""

ZIP_RECORDS = f"""(
    SELECT f[1] AS zip_code, {parse_double("f[2]")} AS lat, {parse_double("f[3]")} AS lon,
           f[4] AS city, f[5] AS state, f[6] AS county
    FROM (SELECT [nullif(trim(field, '"'), '')
                  FOR field IN regexp_extract_all(',' || line, ',("[^"]*"?|[^,]*)', 1)] AS f
          FROM zip_lines WHERE line_no <> 1 AND trim(line, ' ') <> ''))"""
