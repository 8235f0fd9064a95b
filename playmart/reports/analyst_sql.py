"""Analyst-style SQL queries over the star schema tables registered in the Spark catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.warehouse.store import Warehouse
from playmart.warehouse.tables import SONGPLAYS, SONGS, TIME

# A play has one fact row per matched song, each weighted as an equal fraction of the play. The
# songs dimension can have duplicate keys, and the facts are skewed towards popular songs, so both
# sides are pre-aggregated before the join: facts by song, month and plan, the dimension by song.
_MONTHLY_HOURS_SQL = """
WITH plays AS (
    SELECT start_time, level, collect_set(song_id) AS versions
    FROM {songplays}
    GROUP BY user_id, session_id, start_time, level
), played AS (
    SELECT year, month, level, song_id, sum(1 / size(versions)) AS plays
    FROM plays JOIN {time} USING (start_time) LATERAL VIEW explode(versions) AS song_id
    GROUP BY ALL
), lengths AS (
    SELECT song_id, double(max(duration)) AS seconds FROM {songs} GROUP BY song_id
)
SELECT year, month, level, bigint(round(sum(plays))) AS plays, count(*) AS songs,
       zeroifnull(sum(plays * seconds)) / 3600 AS hours_started
FROM played LEFT JOIN lengths USING (song_id)
GROUP BY ALL
"""


def monthly_hours(warehouse: Warehouse) -> DataFrame:
    """Aggregate plays, songs and hours of music started by month and plan.

    The warehouse must have a catalog database. Each play contributes its song's full duration once,
    even if it was skipped. The catalog provides table sizes, so Spark broadcasts a dimension only
    while it is small.
    """
    table_names = {
        table.name: warehouse.catalog.name(table) for table in (SONGPLAYS, SONGS, TIME)
    }
    return warehouse.spark.sql(_MONTHLY_HOURS_SQL.format(**table_names))
