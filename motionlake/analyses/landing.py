"""Schema inference, line validation and commit manifest audits for the landing folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_if,
    explode,
    forall,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType, VariantType

from motionlake.functions.json_text import (
    IS_OBJECT,
    explode_fields,
    is_blank,
    is_mistyped,
    mask_values,
    extract_variants,
)
from motionlake.functions.signal import all_of, all_not_null
from motionlake.operators.aggregates import count_by, max_row_per_key
from motionlake.operators.codec import decode, json_fields, was_not_text
from motionlake.operators.ordering import with_rank
from motionlake.schema import READING_SCHEMA
from motionlake.storage.scratch import materialize
from motionlake.storage.tables import SnapshotTable

LINE_CLASSES = ("blank", "malformed", "mistyped", "incomplete", "valid")
REJECTED_CLASSES = ("malformed", "mistyped", "incomplete")


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer a type compatible with all values of each top-level key in the JSON object lines.

    Lines are not sampled, since a single one can change a type. ``position`` ranks the keys in
    code point order.
    """
    masked_lines = lines.select(
        mask_values(col("line_text")).alias("outline")
    ).distinct()
    entries = explode_fields(masked_lines, "outline")
    json_types = collect_set(nullif("kind", lit("null")))

    def has_only_types(*allowed_types: str) -> Column:
        return forall(json_types, lambda json_type: json_type.isin(*allowed_types))

    data_type = (
        when(array_size(json_types) == 0, "string")
        .when(has_only_types("integer"), "bigint")
        .when(has_only_types("integer", "big_integer", "float"), "double")
        .when(has_only_types("boolean"), "boolean")
        .when(has_only_types("object"), "struct")
        .when(has_only_types("array"), "array")
        .otherwise("string")
    )
    fields = entries.groupBy("field_name").agg(data_type.alias("data_type"))
    ranked = with_rank(fields, ["field_name"], "position")
    return ranked.withColumn("position", col("position").cast("int"))


def to_schema(fields: DataFrame) -> StructType:
    """Convert inferred fields to a ``LandingFolder`` schema. Nested values are read as variants."""
    schema = StructType()
    for field in fields.orderBy("position").collect():
        is_nested = field.data_type in ("struct", "array")
        schema.add(
            field.field_name,
            VariantType() if is_nested else DataType.fromDDL(field.data_type),
        )
    return schema


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into reading columns and label it with its first match in ``LINE_CLASSES``."""
    string_columns = [
        field.name for field in READING_SCHEMA if field.dataType == StringType()
    ]
    numeric_fields = json_fields(
        [name for name in READING_SCHEMA.names if name not in string_columns]
    )
    # Only numeric fields that parse as null can be mistyped, so few lines need a second parse.
    needs_reparse = col(IS_OBJECT) & ~all_not_null(*numeric_fields)
    decoded = decode(lines, "line_text").withColumn(
        "_raw", when(needs_reparse, extract_variants(col("line_text"), numeric_fields))
    )
    has_valid_types = all_of(
        [~was_not_text(name, "line_text") for name in string_columns]
        + [
            ~is_mistyped(col("_raw")[name], field.dataType)
            for name, field in numeric_fields.items()
        ]
    )
    line_class = (
        when(is_blank("line_text"), "blank")
        .when(~col(IS_OBJECT), "malformed")
        .when(~has_valid_types, "mistyped")
        .when(~all_not_null("device", "creation_time"), "incomplete")
        .otherwise("valid")
    )
    return decoded.withColumn("line_class", line_class).drop(IS_OBJECT, "_raw")


def validate_lines(
    lines: DataFrame, valid_table: SnapshotTable, quarantine_table: SnapshotTable
) -> DataFrame:
    """Overwrite the tables with valid readings and rejected lines; return class counts per file."""
    line_class = col("line_class")
    rejected_text = when(line_class.isin(*REJECTED_CLASSES), col("line_text"))
    classified = materialize(
        classify_lines(lines).withColumn("line_text", rejected_text), "lines"
    )
    valid_table.replace(
        classified.filter(line_class == "valid").select(
            "file_name", *READING_SCHEMA.names
        )
    )
    rejected = classified.filter(line_class.isin(*REJECTED_CLASSES))
    quarantine_table.replace(rejected.select("file_name", "line_text", "line_class"))
    return classified.groupBy("file_name").agg(
        count("*").alias("line_count"),
        *[count_if(line_class == name).alias(f"{name}_count") for name in LINE_CLASSES],
    )


def audit_manifests(
    listing: DataFrame, manifests: DataFrame, lines: DataFrame
) -> DataFrame:
    """Reconcile each non-hidden or manifest-listed file against its latest manifest entry.

    ``status`` is committed, missing (added, but absent), stale (removed, but present), removed
    or uncommitted (in no manifest). If a manifest both adds and removes a file, the removal
    takes precedence.
    """
    added, removed = (
        manifests.select(
            explode(column).alias("file_name"),
            "written_at",
            "manifest_name",
            lit(column == "removed_files").alias("removed"),
        )
        for column in ("added_files", "removed_files")
    )
    entries = added.unionByName(removed).filter(all_not_null("file_name"))
    latest_entries = max_row_per_key(
        entries, ["file_name"], ["written_at", "manifest_name", "removed"]
    )
    existing_files = listing.select("file_name", lit(True).alias("in_folder"))
    file_exists = all_not_null("in_folder")
    is_hidden = col("file_name").rlike(r"^[_.]")
    status = (
        when(col("manifest_name").isNull(), "uncommitted")
        .when(col("removed"), when(file_exists, "stale").otherwise("removed"))
        .otherwise(when(file_exists, "committed").otherwise("missing"))
    )
    return (
        latest_entries.join(existing_files, "file_name", "full")
        .filter(all_not_null("manifest_name") | ~is_hidden)
        .join(count_by(lines, ["file_name"], "line_count"), "file_name", "left")
        .select("file_name", "manifest_name", status.alias("status"), "line_count")
        .fillna({"line_count": 0})
    )
