"""DuckDB reference queries for the loading jobs, used by the tests to verify job output."""

from pedalcast.schemas import MEASURES, SITE_MEASURES


def parse_integer_sql(expr: str, sql_type: str = "BIGINT") -> str:
    digits = rf"regexp_replace({expr}, '\.0$', '')"
    return rf"CASE WHEN regexp_full_match({expr}, '-?\d+(\.0)?') THEN TRY_CAST({digits} AS {sql_type}) END"


def parse_double_sql(expr: str) -> str:
    """Return SQL that casts `expr` to DOUBLE, converting NaN to NULL.

    NaN is detected by string matching because DuckDB evaluates `isnan` using Parquet statistics, which exclude NaN.
    """
    return f"CASE WHEN {expr}::VARCHAR NOT ILIKE '%nan%' THEN TRY_CAST({expr} AS DOUBLE) END"


def day(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') THEN TRY_CAST({expr} AS DATE) END"


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS TIMESTAMP) END"


def format_each(template: str, names=MEASURES, separator: str = ", ") -> str:
    """Format `template` with each name in place of {0} and join the results with `separator`."""
    return separator.join(template.format(name) for name in names)


def _quoted_records_sql(file_name: str, max_fields: int) -> str:
    return f"""
    SELECT line_id, f FROM (
        SELECT line_id, [
            nullif(CASE WHEN regexp_full_match(t, '"([^"]|"")*"') THEN replace(t[2:-2], '""', '"') ELSE t END, '')
            FOR t IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
        FROM register_lines WHERE file_name = '{file_name}' AND raw_line <> '')
    WHERE len(f) <= {max_fields}"""


def _lines_with_header_sql(table: str) -> str:
    return f"""
    SELECT line_id, file_name, raw_line, string_split(raw_line, ';') AS f,
           string_split(lower(first_value(raw_line) OVER file), ';') AS h
    FROM {table} WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
    QUALIFY row_number() OVER file > 1"""


def _field_by_name_sql(name: str) -> str:
    return f"f[list_position(h, '{name}')]"


IN_WINDOW = r"regexp_full_match(file_name, 'data-202[45]-(0[1-9]|1[0-2])\.csv')"
IS_MONTHLY_FILE = r"regexp_full_match(file_name, 'data-\d\d\d\d-(0[1-9]|1[0-2])\.csv')"
SITES = f"SELECT * REPLACE ({format_each(parse_double_sql('{0}') + ' AS {0}', ['longitude', 'latitude'])}) FROM count_sites"
GRID_WEATHER = f"SELECT pixel_id, day, {format_each(parse_double_sql('{0}') + ' AS {0}')} FROM grid_weather"

ALL_COUNTS = (
    "SELECT * EXCLUDE (file_name) FROM traffic_counts WHERE file_name LIKE 'data-%.csv'"
)

ENRICHED_COUNTS = f"""
SELECT * FROM ({ALL_COUNTS}) LEFT JOIN ({SITES}) USING (site_id) LEFT JOIN site_directions USING (site_id, direction)"""

_TEXT_COLUMNS = [
    "direction",
    "type",
    "direction_name",
    "name_site",
    "domain",
    "path_nr",
    "district",
    "council",
]
FULL_HISTORY = f"""
SELECT * REPLACE ({format_each("nullif({0}, '') AS {0}", _TEXT_COLUMNS)})
FROM (
    SELECT *
    FROM (SELECT * EXCLUDE (file_name), file_name[6:12] AS source_month FROM traffic_counts WHERE {IS_MONTHLY_FILE})
    LEFT JOIN site_directions USING (site_id, direction) LEFT JOIN ({SITES}) USING (site_id)
    WHERE source_month BETWEEN '2019-08' AND strftime(current_date, '%Y-%m'))"""

ALL_SITE_WEATHER = rf"""
SELECT * FROM (
    SELECT TRY_CAST(regexp_extract(file_name, '_(\d+)\.csv$', 1) AS BIGINT) AS site_id, time,
           {format_each(parse_double_sql("{0}") + " AS {0}", SITE_MEASURES)}
    FROM site_weather WHERE starts_with(file_name, 'weather_site_'))
WHERE site_id IS NOT NULL"""

MANIFEST = """
SELECT source_month, file_name,
       CASE WHEN count(line_id) = 0 THEN 'missing'
            WHEN max(len(string_split(raw_line, ','))) > 6 THEN 'unreadable' ELSE 'loaded' END AS status,
       count(nullif(raw_line, '')) AS line_count, CASE WHEN status = 'loaded' THEN line_count ELSE 0 END AS rows_loaded
FROM (
    SELECT printf('%d-%02d', 2024 + i // 12, i % 12 + 1) AS source_month, 'data-' || source_month || '.csv' AS file_name
    FROM range(24) t(i))
LEFT JOIN count_lines USING (file_name) GROUP BY source_month, file_name"""

VALIDATED_LINES = f"""
SELECT line_id, file_name, raw_line, {parse_integer_sql("f[1]")} AS site_id, nullif(f[2], '') AS direction,
       nullif(f[3], '') AS type, {parse_timestamp_sql("f[4]")} AS start_ts, {parse_timestamp_sql("f[5]")} AS end_ts, {parse_integer_sql("f[6]")} AS amount,
       CASE WHEN len(f) <> 6 THEN 'field_count'
            WHEN site_id IS NULL THEN 'bad_site'
            WHEN direction IS NULL OR type IS NULL THEN 'missing_label'
            WHEN start_ts IS NULL THEN 'bad_start'
            WHEN (end_ts > start_ts) IS NOT TRUE THEN 'bad_end'
            WHEN f[6] NOT IN ('', 'NaN') AND (amount >= 0) IS NOT TRUE THEN 'bad_amount' END AS reason
FROM (SELECT *, string_split(raw_line, ',') AS f FROM count_lines WHERE raw_line <> '')"""

QUARANTINE = f"SELECT line_id, file_name, raw_line, reason FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL"
VALID_LINES = (
    f"SELECT * EXCLUDE (raw_line, reason) FROM ({VALIDATED_LINES}) WHERE reason IS NULL"
)

COMBINED_COUNTS = f"""
SELECT site_id, direction, type, start_ts, end_ts, amount FROM ({VALIDATED_LINES})
WHERE file_name IN (SELECT file_name FROM ({MANIFEST}) WHERE status = 'loaded')"""

SITE_RECORDS = f"""
SELECT line_id, {parse_integer_sql("f[1]")} AS site_id, {parse_integer_sql("f[2]")} AS site_nr, {parse_double_sql("f[3]")} AS longitude,
       {parse_double_sql("f[4]")} AS latitude, f[5] AS name_site, f[6] AS domain, f[7] AS path_nr, f[8] AS district,
       f[9] AS council, {parse_integer_sql("f[10]", "INTEGER")} AS count_interval, {day("f[11]")} AS installation_date
FROM ({_quoted_records_sql("sites.csv", 11)})"""
PARSED_SITES = f"SELECT * EXCLUDE (line_id) FROM ({SITE_RECORDS})"

DIRECTION_RECORDS = f"""
SELECT line_id, {parse_integer_sql("f[1]")} AS site_id, f[2] AS direction, f[3] AS direction_name
FROM ({_quoted_records_sql("richtingen.csv", 3)})"""
PARSED_DIRECTIONS = f"SELECT * EXCLUDE (line_id) FROM ({DIRECTION_RECORDS})"

PIXEL_RECORDS = f"""
SELECT line_id, {parse_integer_sql(_field_by_name_sql("pixel_id"))} AS pixel_id,
       {format_each(parse_double_sql(_field_by_name_sql("{0}")) + " AS {0}", ["pixel_lon_center", "pixel_lat_center"])}
FROM ({_lines_with_header_sql("register_lines")})
WHERE starts_with(file_name, 'pixel_metadata') AND raw_line <> ''
  AND list_has_all(h, ['pixel_id', 'pixel_lon_center', 'pixel_lat_center'])"""
PARSED_PIXELS = f"SELECT * EXCLUDE (line_id) FROM ({PIXEL_RECORDS})"

WEATHER_LINES = f"""
SELECT {parse_integer_sql(_field_by_name_sql("pixel_id"))} AS pixel_id, {day(_field_by_name_sql("day"))} AS day,
       {format_each(parse_double_sql(_field_by_name_sql("{0}")) + " AS {0}", [*MEASURES, "wind_speed"])}, line_id, file_name
FROM ({_lines_with_header_sql("weather_lines")}) WHERE list_has_all(h, ['pixel_id', 'day'])"""
WEATHER_RECORDS = f"""
SELECT line_id, * EXCLUDE (line_id, file_name) FROM ({WEATHER_LINES}) WHERE year(day) IN (2024, 2025)"""
PARSED_WEATHER = f"SELECT * EXCLUDE (line_id) FROM ({WEATHER_RECORDS})"
