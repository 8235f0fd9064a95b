"""Data quality checks for the star schema, and reconciliation of staged events to stored facts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnull,
    least,
    lit,
    struct,
)

from playmart.functions.aggregates import total
from playmart.functions.basics import typed_null
from playmart.functions.digests import DIGEST_FIELDS, row_digest
from playmart.functions.times import truncate_to_second
from playmart.operators.joins import skew_join
from playmart.operators.ranking import top_per_group
from playmart.operators.sizing import estimate_task_count
from playmart.plans.star import (
    IS_PLAY,
    SONG_MATCH_KEY,
    StarSchema,
    with_log_column_names,
    facts_with_duplicates,
    songplay_candidates,
)
from playmart.session import create_small_dataframe
from playmart.warehouse import rules
from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def audit_candidates(table: Table, candidates: DataFrame) -> DataFrame:
    """Count the candidate rows that violate each constraint of ``table`` in a single pass."""
    findings = [
        struct(lit(check.column), lit(check.rule), count("*"), count_if(check.broken))
        for check in rules.build_checks(table, candidates)
    ]
    return (
        candidates.agg(array(*findings).alias("findings"))
        .select(lit(table.name), inline("findings"))
        .toDF("table_name", "column_name", "rule", "checked_rows", "violations")
    )


def constraint_audit(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each star schema constraint with the number of candidate rows that violate it."""
    star = StarSchema(events, catalogue)
    return _union_by_name(
        audit_candidates(table, star.candidates(table)) for table in STAR_TABLES
    )


def count_rejections(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Count the quarantined rows of stored ``tables``, grouped by the first rule they violated."""
    quarantined = _union_by_name(
        warehouse.rejected(table)
        .select(lit(table.name), rules.REJECT_REASON, rules.REJECT_COLUMN)
        .toDF("table_name", "reason", "column_name")
        for table in tables
    )
    return quarantined.groupBy(*quarantined.columns).agg(
        count("*").alias("rejected_rows")
    )


def count_row_differences(
    table: Table, stored: DataFrame, expected: DataFrame, each_once: bool = False
) -> DataFrame:
    """Count a stored table's missing and surplus rows, including duplicates and ignoring row IDs.

    With ``each_once``, the expected rows are treated as deduplicated. Rows are compared by their
    128-bit digests.
    """
    digest = row_digest(*table.data_columns).alias("digest")
    combined = _union_by_name(
        df.select(*table.data_columns, lit(is_stored).alias("is_stored"))
        for df, is_stored in ((stored, True), (expected, False))
    )
    surplus = col("stored") - (least("given", lit(1)) if each_once else col("given"))
    return (
        combined.select(digest, "is_stored")
        .select("digest.*", "is_stored")
        .repartition(estimate_task_count(combined), *DIGEST_FIELDS)
        .groupBy(*DIGEST_FIELDS)
        .agg(
            count_if("is_stored").alias("stored"),
            expr("count_if(NOT is_stored) AS given"),
        )
        .agg(
            lit(table.name).alias("table_name"),
            total("stored").alias("stored_rows"),
            total(-surplus, where=surplus < 0).alias("missing_rows"),
            total(surplus, where=surplus > 0).alias("surplus_rows"),
        )
    )


def compare_with_rebuild(warehouse: Warehouse, rebuilt: StarSchema) -> DataFrame:
    """Compare each stored star schema table with a full rebuild, row by row.

    Missing rows indicate a load that was never built; surplus rows indicate a build that ran twice.
    """

    def compare_table(table: Table) -> DataFrame:
        if table != SONGPLAYS:
            return count_row_differences(
                table, warehouse.read(table), rebuilt.rows(table)
            )
        # The comparison already groups identical facts, so let it deduplicate them too.
        facts = facts_with_duplicates(rebuilt.events, rebuilt.catalogue)
        return count_row_differences(
            table, warehouse.read(table), facts, each_once=True
        )

    return _union_by_name(map(compare_table, STAR_TABLES))


def _dimension_key(table: Table) -> Column:
    """Return a struct of the dimension name and key, with fields for string and timestamp keys."""
    key = col(table.sort_key)
    text, time = (
        (typed_null("string"), key)
        if table == TIME
        else (key, typed_null("timestamp_ntz"))
    )
    return struct(
        lit(table.name).alias("dimension"), text.alias("text"), time.alias("time")
    )


def integrity_check(
    facts: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    time: DataFrame,
) -> DataFrame:
    """Count duplicate keys, unused keys, orphan facts and join output rows for each dimension.

    Both sides are only counted by key, which avoids running a join that could fan out.
    """
    dimensions = {USERS: users, SONGS: songs, ARTISTS: artists, TIME: time}

    def select_keys(df: DataFrame, tables: Iterable[Table], side: str) -> DataFrame:
        return df.select(
            inline(array(*map(_dimension_key, tables))), lit(1).alias(side)
        )

    key_dfs = [
        # Placeholder rows keep empty dimensions in the output without affecting the counts.
        create_small_dataframe(
            facts.sparkSession,
            [(table.name,) for table in dimensions],
            "dimension string",
        ),
        select_keys(facts, dimensions, "fact"),
        *(select_keys(df, [table], "member") for table, df in dimensions.items()),
    ]
    fact_count = col("uses")
    dim_count = col("members")
    return (
        _union_by_name(key_dfs)
        .groupBy("dimension", "text", "time")
        .agg(count("fact").alias("uses"), count("member").alias("members"))
        .groupBy("dimension")
        .agg(
            F.sum(dim_count).alias("dimension_rows"),
            count_if(dim_count > 1).alias("repeated_keys"),
            count_if((dim_count > 0) & (fact_count == 0)).alias("unused_keys"),
            total(fact_count, where=dim_count == 0).alias("orphan_facts"),
            F.sum(fact_count * dim_count).alias("joined_rows"),
        )
    )


def reconciliation(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Reconcile daily row counts at each stage from logged events to stored facts."""
    dated_events = events.withColumn(
        "event_date", truncate_to_second("ts").cast("date")
    )
    event_counts = dated_events.groupBy("event_date").agg(
        count("*").alias("event_rows"), count_if(expr(IS_PLAY)).alias("play_rows")
    )
    song_counts = (
        with_log_column_names(catalogue)
        .groupBy(*SONG_MATCH_KEY)
        .agg(count("*").alias("records"))
    )
    match_counts = (
        skew_join(dated_events.filter(IS_PLAY), song_counts, SONG_MATCH_KEY)
        .groupBy("event_date")
        .agg(count("*").alias("matched_rows"), F.sum("records").alias("joined_rows"))
    )
    fact_counts = (
        rules.validate_rows(SONGPLAYS, songplay_candidates(events, catalogue))
        .groupBy(col("start_time").cast("date").alias("event_date"))
        .agg(
            count(rules.REJECT_REASON).alias("rejected_facts"),
            count_if(isnull(rules.REJECT_REASON)).alias("stored_facts"),
        )
    )
    stage_counts = _union_by_name((event_counts, match_counts, fact_counts))
    return (
        stage_counts.groupBy("event_date")
        .agg(*(total(name).alias(name) for name in stage_counts.columns[1:]))
        .selectExpr(
            "event_date",
            "event_rows",
            "play_rows",
            "play_rows - matched_rows AS unmatched_rows",
            "joined_rows",
            "joined_rows - rejected_facts - stored_facts AS repeats_removed",
            "rejected_facts",
            "stored_facts",
        )
    )


def find_hot_keys(tables: Mapping[Table, DataFrame], limit: int = 10) -> DataFrame:
    """Return each table's top distribution key values, with row share and ratio to the mean."""
    counts = _union_by_name(
        df.groupBy(table.shard_key)
        .count()
        .select(lit(table.name), col(table.shard_key).cast("string"), "count")
        .toDF("table_name", "key_value", "row_count")
        for table, df in tables.items()
    )
    totals = counts.groupBy("table_name").agg(
        F.sum("row_count").alias("total"), avg("row_count").alias("mean")
    )
    hot_keys = top_per_group(
        counts, ["table_name"], [desc("row_count"), "key_value"], limit
    )
    return hot_keys.join(totals, "table_name").selectExpr(
        "table_name",
        "position",
        "key_value",
        "row_count",
        "row_count / total AS share",
        "row_count / mean AS times_mean",
    )


def distribution_skew(
    events: DataFrame, catalogue: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the ten most frequent keys in each of the three tables with a distribution key."""
    return find_hot_keys(
        {STAGING_EVENTS: events, STAGING_SONGS: catalogue, SONGPLAYS: facts}
    )
