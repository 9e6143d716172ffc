"""DuckDB reference queries for the ingestion jobs, run against the raw line tables."""

from halfstar.plans.inputs_sql import FACTS


def _parse_number_sql(position: int, pattern: str, sql_type: str) -> str:
    field = f"trim(fields[{position}], ' ')"
    return f"if(regexp_full_match({field}, '{pattern}'), try_cast({field} AS {sql_type}), NULL)"


_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = "[+-]?[0-9]+([.][0-9]+)?"

PARSED_RATINGS = f"""
parsed_ratings AS (
    SELECT file_name, line_id,
        {_parse_number_sql(1, _INTEGER_PATTERN, "BIGINT")} AS user_id,
        {_parse_number_sql(2, _INTEGER_PATTERN, "BIGINT")} AS movie_id,
        {_parse_number_sql(3, _DECIMAL_PATTERN, "DOUBLE")} AS rating,
        {_parse_number_sql(4, _INTEGER_PATTERN, "BIGINT")} AS ts
    FROM (SELECT *, string_split(raw_line, '::') AS fields FROM rating_lines)
    WHERE len(fields) = 4
)"""

PARSED_CATALOGUE = f"""
parsed_catalogue AS (
    SELECT line_id, {_parse_number_sql(1, _INTEGER_PATTERN, "BIGINT")} AS movie_id,
        coalesce(fields[2], '') AS title,
        coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(raw_line, '::') AS fields FROM movie_lines)
)"""

PREVIEW_RATING_FILES = f"""
WITH {PARSED_RATINGS}
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY line_id))::INT AS position,
    line_id, user_id, movie_id, rating, ts
FROM parsed_ratings
QUALIFY position <= 6"""

TAB_SEPARATE_RATING_LINES = """
SELECT line_id, file_name, replace(raw_line, '::', chr(9)) AS line FROM rating_lines"""

BUILD_RATING_FACTS = f"WITH {FACTS} SELECT * FROM facts"
