"""Data quality audits for a dump: malformed records, missing data, and the rows the analyses drop as a result."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    struct,
    transform_values,
    when,
    xxhash64,
)

from threadmill import schema
from threadmill.functions import xml
from threadmill.functions.codes import decode_code
from threadmill.operators.joins import join_lookup
from threadmill.operators.statistics import total, fill_missing_groups
from threadmill.schema import (
    ANY_RECORD,
    POSTS,
    RECORD_ID,
    USERS,
    ValidationProfile,
    Table,
)
from threadmill.sources.lines import extract_folder
from threadmill.sources.records import (
    is_garbled,
    read_records,
    parse_typed_lines,
    validate_lines,
)
from threadmill.sources.workspace import materialize

AUDITED_PROFILES = (
    schema.FAVORITE_POSTS,
    schema.DATED_POSTS,
    schema.POSTS_WITH_METRICS,
    schema.TAGGED_POSTS,
    schema.TRAINING_POSTS,
)

# For each table, its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    POSTS: {
        "parent_id": POSTS,
        "accepted_answer_id": POSTS,
        "owner_user_id": USERS,
        "last_editor_user_id": USERS,
    },
    schema.VOTES: {"post_id": POSTS, "user_id": USERS},
    schema.COMMENTS: {"post_id": POSTS, "user_id": USERS},
    schema.HISTORY: {"post_id": POSTS, "user_id": USERS},
    schema.LINKS: {"post_id": POSTS, "related_post_id": POSTS},
    schema.BADGES: {"user_id": USERS},
}
PRIMARY_KEYS = {POSTS: "post_id", USERS: "user_id"}
LINKED_TABLES = (*FOREIGN_KEYS, USERS)

CODE_COLUMNS = (
    (POSTS, "post_type_id", schema.POST_TYPES),
    (schema.VOTES, "vote_type_id", schema.VOTE_TYPES),
    (schema.HISTORY, "post_history_type_id", schema.HISTORY_TYPES),
    (schema.HISTORY, "close_reason_id", schema.CLOSE_REASONS),
    (schema.LINKS, "post_link_type_id", schema.LINK_TYPES),
)


def line_counts(validated_lines: DataFrame, *group_by: Column | str) -> DataFrame:
    """Count total lines, row lines and rejected rows per group. The input must have an `is_valid` column."""
    return validated_lines.groupBy(*group_by).agg(
        count("*").alias("total_lines"),
        count("is_valid").alias("row_lines"),
        count_if(~col("is_valid")).alias("rejected_rows"),
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's skipped, valid and rejected lines. A file without a closing tag was truncated."""
    return (
        parse_typed_lines(lines, ANY_RECORD)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            count_if(col("is_valid").isNull()).alias("skipped_lines"),
            count_if("is_valid").alias("records"),
            count_if(~col("is_valid")).alias("rejected_rows"),
            count_distinct("record_id").alias("distinct_ids"),
            bool_or(xml.is_closing_line(col("line_text"))).alias("is_closed"),
        )
    )


def build_reject_report(rejected_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Report each distinct rejected line and whether its folder has a valid record matching its raw Id."""
    folder = extract_folder().alias("folder")
    valid_ids = records.select(
        folder, col("record_id").alias("claimed_id"), lit(True).alias("has_valid_copy")
    )
    distinct_rejects = (
        rejected_lines.groupBy("file_name", "line_text")
        .agg(count("*").alias("copies"))
        .select("*", folder, xml.extract_raw_id(col("line_text")).alias("claimed_id"))
    )
    return (
        join_lookup(
            distinct_rejects, valid_ids.distinct(), ["folder", "claimed_id"], "left"
        )
        .select("file_name", "line_text", "copies", "claimed_id", "has_valid_copy")
        .fillna(False)
    )


def profile_attributes(lines: DataFrame) -> DataFrame:
    """Profile the completeness of every attribute found in each folder, including undocumented ones."""
    key_stats = materialize(
        validate_lines(lines)
        .select(extract_folder().alias("folder"), explode("attributes"))
        .groupBy("folder", "key")
        .agg(
            count("*").alias("present"),
            count_if(col("value") == "").alias("empty_values"),
            F.max(length("value")).cast("bigint").alias("max_length"),
        )
        .withColumn("attribute", xml.attribute_name(col("key")))
    )
    is_attribute = col("attribute").isNotNull()
    record_counts = key_stats.filter(~is_attribute).select(
        "folder", col("present").alias("records")
    )
    absent_count = (col("records") - col("present")).alias("absent")
    return join_lookup(key_stats.filter(is_attribute), record_counts, "folder").select(
        "folder", "attribute", "present", absent_count, "empty_values", "max_length"
    )


def audit_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Per folder and attribute, count the duplicate Ids that have the attribute and those with conflicting values.

    A record that lacks the attribute conflicts with one that has it. Values are compared by 64-bit hash,
    so no body text is materialized or shuffled, and only records with duplicate Ids are exploded.
    """
    record_id = xml.try_cast_attribute(
        xml.attribute(col("attributes"), RECORD_ID.attribute), RECORD_ID.type
    )
    hashes = transform_values("attributes", lambda _, value: xxhash64(value))
    parsed = validate_lines(lines).select(
        extract_folder().alias("folder"), record_id.alias("id"), hashes.alias("hashes")
    )
    records = materialize(parsed.filter(col("id").isNotNull()))
    duplicate_ids = (
        records.groupBy("folder", "id")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_lookup(records, duplicate_ids, ["id", "folder"])
        .select("folder", "id", "copies", explode("hashes"))
        .groupBy(
            "folder", "id", "copies", xml.attribute_name(col("key")).alias("attribute")
        )
        .agg(
            ((count("*") < col("copies")) | (F.min("value") < F.max("value"))).alias(
                "disagrees"
            )
        )
        .filter(col("attribute").isNotNull())
        .groupBy("folder", "attribute")
        .agg(
            count("*").alias("repeated_ids"),
            count_if("disagrees").alias("conflicting_ids"),
        )
    )


def audit_type_codes(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Report each type code in use with its `meaning` (null if undocumented), row count, and first and last seen times."""

    def summarize_codes(
        table: Table, column: str, labels: Mapping[int, str]
    ) -> DataFrame:
        non_null_rows = tables[table].filter(col(column).isNotNull())
        counts = non_null_rows.groupBy(col(column).alias("code")).agg(
            count("*").alias("row_count"),
            F.min("created_at").alias("first_seen_at"),
            F.max("created_at").alias("last_seen_at"),
        )
        qualified_name = lit(f"{table.name}.{column}").alias("code_column")
        return counts.select(
            qualified_name, "*", decode_code("code", labels).alias("meaning")
        )

    return reduce(
        DataFrame.union, (summarize_codes(*column_spec) for column_spec in CODE_COLUMNS)
    )


def count_rejects_by_profile(
    post_lines: DataFrame, profiles: Sequence[ValidationProfile] = AUDITED_PROFILES
) -> DataFrame:
    """Per profile, count the well-formed posts that are valid, lack a required attribute, or have an unparseable one."""

    def count_outcomes(profile: ValidationProfile) -> Column:
        has_missing = reduce(
            operator.or_,
            (col(column).isNull() & ~is_garbled(column) for column in profile.required),
        )
        has_unparseable = reduce(operator.or_, map(is_garbled, profile.table.columns))
        return struct(
            lit(profile.name).alias("profile"),
            count_if(~has_missing & ~has_unparseable).alias("kept"),
            count_if(has_missing).alias("missing"),
            count_if(~has_missing & has_unparseable).alias("unreadable"),
        )

    records = read_records(post_lines, schema.project_table_for_profiles(profiles))
    return records.agg(array(*map(count_outcomes, profiles)).alias("tallies")).select(
        inline("tallies")
    )


def audit_foreign_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """For each foreign key, count the null and dangling references that an inner join would drop.

    Each table is read once and its keys are aggregated before the join, so hot keys do not cause skew.
    """
    foreign_key_names = [
        f"{table.name}.{column}"
        for table, keys in FOREIGN_KEYS.items()
        for column in keys
    ]
    references = reduce(
        DataFrame.union,
        (_unpivot_foreign_keys(tables[table], table) for table in FOREIGN_KEYS),
    )
    primary_keys = reduce(
        DataFrame.union,
        (
            tables[table].select(lit(table.name), key, lit(True))
            for table, key in PRIMARY_KEYS.items()
        ),
    )
    is_dangling = col("id").isNotNull() & col("found").isNull()
    count_aggs = {
        "total_rows": total("count"),
        "null_rows": total(when(col("id").isNull(), col("count"))),
        "dangling_rows": total(when(is_dangling, col("count"))),
        "dangling_ids": count_if(is_dangling),
    }
    audit = (
        references.groupBy("reference", "target", "id")
        .count()
        .join(primary_keys.toDF("target", "id", "found"), ["target", "id"], "left")
        .groupBy("reference")
        .agg(*(agg.alias(name) for name, agg in count_aggs.items()))
    )
    return fill_missing_groups(audit, "reference", foreign_key_names, list(count_aggs))


def _unpivot_foreign_keys(df: DataFrame, table: Table) -> DataFrame:
    references = [
        struct(
            lit(f"{table.name}.{column}").alias("reference"),
            lit(target.name).alias("target"),
            col(column).alias("id"),
        )
        for column, target in FOREIGN_KEYS[table].items()
    ]
    return df.select(inline(array(*references)))
