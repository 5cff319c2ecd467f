"""Recipe CSV parsing, with strict validation of whole files and per-line validation of ingested lines.

A field containing a comma, double quote or line break is enclosed in double quotes, and embedded
quotes are doubled. A backslash is not an escape character.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    replace,
    struct,
    substring,
    transform,
    when,
)

from pantrylake import schemas
from pantrylake.errors import InputError
from pantrylake.operators.lineage import materialize_table
from pantrylake.sources.csv_types import infer_column_type, parse_field
from pantrylake.sources.datasets import require_columns
from pantrylake.sources.text_files import read_csv_records

# Spark CSV writer options for the same dialect.
CSV_DIALECT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}

STATUS_OK = "ok"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+")++|[^,"]*+'


def read_recipe_csv(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read and validate the CSV files at `path`, returning all columns in header order.

    The four recipe columns are required. Extra columns are strings, or are typed by `infer_column_type`
    if `infer_types` is set. All records are validated eagerly: malformed quoting, a wrong field count,
    a non-integer ID or a mismatched header raises `InputError`. Spark's built-in reader would silently
    repair some of these, and it reads a file with multiline fields in a single task.
    """
    observation = Observation()
    records_df = read_csv_records(spark, path).withColumn("fields", _fields("record"))
    records_df = records_df.withColumns(
        {
            "is_whole": _is_fully_parsed("record"),
            "fields": transform("fields", _unquote_field),
        }
    )
    first_header = min_by("fields", when(col("is_header"), col("file_name"))).alias(
        "header"
    )
    records_df = materialize_table(
        records_df.drop("record").observe(observation, first_header)
    )

    header = [
        name or f"_c{i}" for i, name in enumerate(observation.get["header"] or [])
    ]
    require_columns(header, schemas.RECIPES, path)
    fields = {name.lower(): get("fields", i) for i, name in enumerate(header)}
    if len(fields) < len(header):
        raise InputError(f"{path} names a column twice")

    columns_to_infer = [
        name for name in fields if infer_types and name not in schemas.RECIPES
    ]
    inference_exprs = [
        infer_column_type(when(~col("is_header"), fields[name]))
        for name in columns_to_infer
    ]
    first_error, *inferred_types = records_df.agg(
        _first_malformed_record(fields), *inference_exprs
    ).first()
    if first_error:
        file_name, line_no, reason = first_error
        raise InputError(
            f"{path} cannot be read as recipe CSV: {reason} in line {line_no} of {file_name}"
        )
    column_types = {**schemas.RECIPES, **dict(zip(columns_to_infer, inferred_types))}
    typed_cols = [
        parse_field(field, column_types.get(name, "string"))
        for name, field in fields.items()
    ]
    return records_df.filter(~col("is_header")).select(*typed_cols).toDF(*header)


def parse_recipe_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each non-header line, adding a `status` and recipe columns that are null unless the status is 'ok'.

    An invalid line's status is its first failed check: 'blank', 'bad_quoting', 'wrong_field_count' or 'bad_id'.
    Spark's CSV reader repairs malformed quoting where it can, so it cannot distinguish these cases.
    """
    raw_id, name, url, ingredients = (
        _unquote_field(get("fields", i)) for i in range(len(schemas.RECIPES))
    )
    recipe_id = when(raw_id.rlike(r"\A[0-9]+\z"), raw_id.try_cast("bigint"))
    status = (
        when(coalesce("line_text", lit("")) == "", "blank")
        .when(~_is_fully_parsed("line_text"), "bad_quoting")
        .when(array_size("fields") != len(schemas.RECIPES), "wrong_field_count")
        .when(recipe_id.isNull(), "bad_id")
        .otherwise(STATUS_OK)
    )
    validated_df = (
        lines_df.filter(col("line_no") > 1)
        .withColumn("fields", _fields("line_text"))
        .withColumn("status", status)
    )
    values = {"id": recipe_id, "name": name, "url": url, "ingredients": ingredients}
    recipe_cols = [
        when(col("status") == STATUS_OK, value).alias(column)
        for column, value in values.items()
    ]
    return validated_df.select(
        "file_name", "line_no", "line_text", "status", *recipe_cols
    )


def get_accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid recipes with their source file name and line number."""
    return parsed_df.filter(col("status") == STATUS_OK).select(
        "file_name", "line_no", *schemas.RECIPES
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their file name, line number, raw text and status."""
    return parsed_df.filter(col("status") != STATUS_OK).select(
        "file_name", "line_no", "line_text", "status"
    )


def _fields(record_col: str) -> Column:
    """Split a record into raw fields, keeping quotes and stopping at the first malformed field."""
    return regexp_extract_all(
        concat(record_col, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def _is_fully_parsed(record_col: str) -> Column:
    return octet_length(array_join("fields", ",")) == octet_length(record_col)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _first_malformed_record(fields: dict[str, Column]) -> Column:
    """Build an aggregate that returns the first malformed record's file name, line number and reason (`what`)."""
    header_names = [
        coalesce(lower(field), lit(f"_c{i}")) for i, field in enumerate(fields.values())
    ]
    has_valid_id = (
        fields["id"].rlike(r"\A[+-]?[0-9]+\z")
        & fields["id"].try_cast("bigint").isNotNull()
    )
    reason = (
        when(~col("is_whole"), "a stray or unpaired double quote")
        .when(
            array_size("fields") != len(fields),
            f"more or fewer fields than {len(fields)}",
        )
        .when(
            col("is_header"),
            when(array(*header_names) != lit(list(fields)), "another header"),
        )
        .when(fields["id"].isNotNull() & ~has_valid_id, "an id that is no whole number")
    )
    return F.min(
        when(reason.isNotNull(), struct("file_name", "line_no", reason.alias("what")))
    )
