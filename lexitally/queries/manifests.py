"""Schema inference and validation for the raw CSV lines of the passenger manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.passengers import validate_passenger_csv_job
from lexitally.operators.records import manifests
from lexitally.plans.scratch import scratch_path
from lexitally.sources.tables import read_table, repartition_if_needed

_HEADER = "PassengerId,VoyageId,Survived,Class,Name,Sex,Age,Relatives,Fare,Port"
_DOUBLE = "NaN|-?[0-9]+([.][0-9]+)?"

# Split each manifest line into its raw CSV fields (``written``) and their parsed values (``fields``).
SPLIT_MANIFEST_LINES = r"""
SELECT *, line IS NULL OR regexp_full_match(line, '[ \t]*') AS blank,
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1) AS written,
    list_transform(written, lambda field: nullif(
        if(field[1] = '"', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), ''
    )) AS fields
FROM manifest_lines
"""


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each manifest's column types from all of its values, exposing schema drift between manifests."""
    return manifests.infer_csv_types(
        repartition_if_needed(read_table(spark, data_dir, "manifest_lines"))
    )


INFER_CSV_TYPES_SQL = f"""
WITH cells AS (
    SELECT manifest_id, unnest(string_split('{_HEADER}', ',')) AS column_name,
        unnest(if(line_no = 1 OR blank, [], fields[:10])) AS field
    FROM ({SPLIT_MANIFEST_LINES})
), integers AS (
    SELECT *, if(regexp_full_match(field, '-?[0-9]+'), field, NULL) AS digits FROM cells
)
SELECT manifest_id, column_name, count(field) AS filled,
    CASE WHEN filled = 0 THEN 'string'
        WHEN count(try_cast(digits AS INT)) = filled THEN 'int'
        WHEN count(try_cast(digits AS BIGINT)) = filled THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '{_DOUBLE}')) THEN 'double'
        ELSE 'string' END AS inferred_type
FROM integers GROUP BY manifest_id, column_name
"""


def validate_passenger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manifest line's status, writing valid records with typed columns and quarantining the rest."""
    return validate_passenger_csv_job(
        repartition_if_needed(read_table(spark, data_dir, "manifest_lines")),
        scratch_path(spark),
    )


VALIDATE_PASSENGER_CSV_SQL = f"""
SELECT manifest_id, line_no,
    CASE WHEN blank THEN 'blank'
        WHEN line = '{_HEADER}' THEN 'header'
        WHEN len(written) <> 10 OR NOT regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))*') THEN 'malformed'
        WHEN fields[3] NOT IN ('0', '1') THEN 'bad_survived'
        WHEN NOT regexp_full_match(fields[7], '{_DOUBLE}') THEN 'bad_age'
        WHEN NOT regexp_full_match(fields[9], '{_DOUBLE}') THEN 'bad_fare'
        ELSE 'ok' END AS status
FROM ({SPLIT_MANIFEST_LINES}) WHERE line_no > 1
"""
