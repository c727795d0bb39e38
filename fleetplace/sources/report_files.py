"""Read and write experiment reports as nested JSON files, and parse archives of raw report JSON."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fleetplace.functions.numeric import is_true, nan_to_null
from fleetplace.runtime import evaluate_once
from fleetplace.schemas import REPORT
from fleetplace.sources.replacement import resolve_current_path, replace_path

# Require standard JSON, except for the unquoted NaN that many writers emit.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_REPORT_NAME = "report.json"
_COLUMN_PREFIXES = {"control_metrics": "control_", "treatment_metrics": "treatment_"}


def report_path(folder: str) -> str:
    """Return the path of the report in an experiment's output folder."""
    return f"{folder}/{_REPORT_NAME}"


def write_report(report: DataFrame, folder: str) -> DataFrame:
    """Write a single-row report, atomically replacing any existing one, and return the stored report."""
    writer = report.coalesce(1).write.options(ignoreNullFields=False)
    replace_path(report.sparkSession, folder, _REPORT_NAME, writer.json)
    return read_report(report.sparkSession, report_path(folder))


def read_saved_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the last committed report in a folder, even if a replacement is in progress or has failed."""
    return read_report(spark, resolve_current_path(spark, folder, _REPORT_NAME))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read each single-line or multiline report file into one row of four sections. Malformed files raise an error."""
    raw_df = spark.read.text(path, wholetext=True).select(
        "_metadata.file_path", "value"
    )
    readable_check = F.assert_true(
        "is_readable",
        F.format_string("%s is not one complete JSON object.", "report_id"),
    )
    return (
        parse_archive(raw_df.toDF("report_id", "report_json"))
        .filter(readable_check.isNull())
        .select(*REPORT.names)
    )


def is_json_object(text: Column | str) -> Column:
    """True if the text is exactly one complete JSON object.

    ``from_json`` stops at the first closing brace and ignores what follows. As the first element of an
    array, the text has to be read to its end before the second element is reached. That element holds the
    text's own hash, so the text cannot pose as it.
    """
    text_hash = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"seal":"'), text_hash, F.lit('"}]'))
    elements = F.from_json(wrapped, "array<struct<seal: string>>", _JSON_OPTIONS)
    element_checks = F.transform(
        elements,
        lambda x, i: F.when(i == 0, x.isNotNull()).otherwise(x.seal == text_hash),
    )
    return is_true(element_checks == F.array(F.lit(True), F.lit(True)))


def parse_archive(archive: DataFrame) -> DataFrame:
    """Parse each archived JSON string into ``is_readable`` and four report sections, which are null if unreadable."""
    report = F.when(
        F.col("is_readable"), F.from_json("report_json", REPORT, _JSON_OPTIONS)
    )
    return (
        evaluate_once(archive, is_readable=is_json_object("report_json"))
        .transform(evaluate_once, report=report)
        .select("report_id", "is_readable", "report_json", "report.*")
        .withColumns(
            {section: _nullify_unquoted_nan(section) for section in _COLUMN_PREFIXES}
        )
        .drop("report_json")
    )


def flatten_reports(reports: DataFrame) -> DataFrame:
    """Flatten the four sections into top-level columns, converting NaN to null. Other columns are preserved."""
    columns = [name for name in reports.columns if name not in REPORT.names]
    for section in REPORT:
        for field in section.dataType:
            value = F.col(section.name)[field.name]
            name = _COLUMN_PREFIXES.get(section.name, "") + field.name
            columns.append(
                (nan_to_null(value) if field.dataType == DoubleType() else value).alias(
                    name
                )
            )
    return reports.select(*columns)


def _nullify_unquoted_nan(section: str) -> Column:
    """Set the section's ``strategy`` to null if it is an unquoted NaN in the source JSON.

    Spark reads an unquoted NaN in a string field as ``"NaN"``, quotes included. Unlike a real string with that
    content, it also parses as a double.
    """
    strategy = F.col(section)["strategy"]
    numeric_value = F.from_json(
        "report_json", f"{section} struct<strategy: double>", _JSON_OPTIONS
    )[section]["strategy"]
    return F.col(section).withField(
        "strategy",
        F.when((strategy == '"NaN"') & F.isnan(numeric_value), None).otherwise(
            strategy
        ),
    )
