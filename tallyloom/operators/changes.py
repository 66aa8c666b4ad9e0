"""Keyed changes to tables: merge (upsert), replace, delete and change logs.

Each operator returns a new DataFrame; saving it is the caller's choice (see
``tallyloom.sinks``).  All are equi-joins on the key, planned by Spark as a
broadcast or a sort-merge join depending on measured sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class MergeConflict(ValueError):
    """Two source rows match the same target row."""


def _and(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def check_single_match(target: DataFrame, source: DataFrame, keys: list[str]) -> None:
    """Raise MergeConflict when a key held by the target appears twice in the source.

    Only the repeated source keys (normally none) travel to the semi-join,
    and a single row is fetched to the driver.
    """
    repeated = (source.where(_and([F.col(k).isNotNull() for k in keys]))
                .groupBy(*keys).count().where("count > 1").drop("count"))
    hit = repeated.join(target.select(*keys), keys, "left_semi").limit(1).collect()
    if hit:
        raise MergeConflict(f"several source rows match the target row with key {hit[0].asDict()}")


def merge_marked(target: DataFrame, source: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Full outer join of target and source on ``keys`` with presence markers.

    Columns: the keys, the merged values, and ``_in_target`` / ``_in_source``.
    A NULL key matches nothing, so such rows keep their own side.
    """
    t = target.select(*keys, *[F.col(v).alias(f"_t_{v}") for v in values], F.lit(True).alias("_in_target"))
    s = source.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *[F.col(v).alias(f"_s_{v}") for v in values],
                      F.lit(True).alias("_in_source"))
    joined = t.join(s, _and([t[k] == s[f"_s_{k}"] for k in keys]), "full_outer")
    in_t = F.coalesce(F.col("_in_target"), F.lit(False))
    in_s = F.coalesce(F.col("_in_source"), F.lit(False))
    return joined.select(
        *[F.when(in_t, F.col(k)).otherwise(F.col(f"_s_{k}")).alias(k) for k in keys],
        # a matched row takes the source's value, NULL included
        *[F.when(in_s, F.col(f"_s_{v}")).otherwise(F.col(f"_t_{v}")).alias(v) for v in values],
        in_t.alias("_in_target"), in_s.alias("_in_source"))


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], values: list[str],
                 check: bool = True) -> DataFrame:
    """MERGE: matched target rows take the source's values, new keys are inserted,
    other target rows stay.  Nothing is deleted."""
    if check:
        check_single_match(target, source, keys)
    return merge_marked(target, source, keys, values).drop("_in_target", "_in_source")


def merge_summary(target: DataFrame, source: DataFrame, keys: list[str], values: list[str],
                  by: str) -> DataFrame:
    """Per value of ``by``: target rows updated, source rows inserted, target rows kept."""
    marked = merge_marked(target, source, keys, values)
    return (marked.groupBy(by).agg(
        F.count_if(F.col("_in_target") & F.col("_in_source")).alias("n_updated"),
        F.count_if(~F.col("_in_target")).alias("n_inserted"),
        F.count_if(~F.col("_in_source")).alias("n_kept")))


def latest_per_key(changes: DataFrame, key: str, seq: str, payload: list[str]) -> DataFrame:
    """The change with the largest ``seq`` for every key.

    A grouped ``max_by`` is aggregated partially on each partition before the
    shuffle, so one very busy key costs one row per partition, not one task
    holding all of its changes.
    """
    latest = F.max_by(F.struct(F.col(seq), *[F.col(c) for c in payload]), F.col(seq))
    return changes.groupBy(key).agg(latest.alias("_last")).select(key, "_last.*")


def replace_by_key(target: DataFrame, rows: DataFrame, key: str, rows_key: str | None = None) -> DataFrame:
    """Whole-record replacement: rows replace target records of the same key
    (omitted columns become NULL) and create missing keys."""
    rows_key = rows_key or key
    rows = rows.withColumnRenamed(rows_key, key) if rows_key != key else rows
    kept = target.join(rows.select(key), key, "left_anti")
    return kept.unionByName(rows, allowMissingColumns=True)


def delete_by_key(target: DataFrame, keys: DataFrame, key: str, keys_col: str | None = None) -> DataFrame:
    """Target rows whose key is not listed; keys matching nothing change nothing."""
    keys_col = keys_col or key
    return target.join(keys.select(F.col(keys_col).alias(key)), key, "left_anti")


def apply_change_log(snapshot: DataFrame, changes: DataFrame, key: str, seq: str, op: str,
                     payload: list[str], set_op: str = "set", delete_op: str = "delete",
                     changes_key: str | None = None) -> DataFrame:
    """State after an ordered log of sets and deletes: the last change per key wins.

    A set replaces the whole record (or creates it), a delete removes it, and
    keys without changes keep their snapshot record.
    """
    changes_key = changes_key or key
    last = latest_per_key(changes, changes_key, seq, [op, *payload]).withColumnRenamed(changes_key, key)
    untouched = snapshot.join(last.select(key), key, "left_anti")
    sets = last.where(F.col(op) == set_op).drop(seq, op)
    return untouched.unionByName(sets, allowMissingColumns=True)


def add_counts(counters: DataFrame, events: DataFrame, key: str, counter: str, events_key: str | None = None,
               weight: str | None = None) -> DataFrame:
    """Add the number of events per key to a counter column (all repeats count).

    With ``weight`` the events are already counted and that column is summed.
    Keys without events keep their counter.
    """
    events_key = events_key or key
    amount = F.sum(weight) if weight else F.count(F.lit(1))
    counts = events.groupBy(F.col(events_key).alias(key)).agg(amount.alias("_n"))
    return (counters.join(counts, key, "left")
            .withColumn(counter, (F.col(counter) + F.coalesce(F.col("_n"), F.lit(0))).cast(counters.schema[counter].dataType))
            .drop("_n"))


class MissingKeys(KeyError):
    """A lookup asked to fail on keys that match no row."""


def lookup_keys(df: DataFrame, keys: DataFrame, key: str, on_missing: str = "null") -> DataFrame:
    """Rows of ``df`` for every row of ``keys`` with a ``found`` flag; a miss gives NULLs or an error."""
    marked = df.withColumn("_found", F.lit(True))
    out = keys.join(marked, key, "left").withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")
    if on_missing == "error":
        miss = out.where(~F.col("found")).select(key).limit(1).collect()
        if miss:
            raise MissingKeys(f"no row for key {miss[0][0]!r}")
    return out


def join_children(parent: DataFrame, child: DataFrame, parent_key: str, fk: str, order: str,
                  position: str = "position") -> DataFrame:
    """Each parent with its children numbered from 1 by ``order``; a childless parent keeps one row
    with NULL child columns and position.  Numbering is a window per parent, which holds one
    parent's children."""
    joined = parent.join(child, parent[parent_key] == child[fk], "left").drop(child[fk])
    number = F.when(F.col(order).isNotNull(), F.row_number().over(Window.partitionBy(parent_key).orderBy(order)))
    return joined.withColumn(position, number.cast("int"))


def delete_cascade(parent: DataFrame, child: DataFrame, doomed: DataFrame, key: str, fk: str
                   ) -> tuple[DataFrame, DataFrame]:
    """Remaining (parent, child) rows after deleting the ``doomed`` parent keys and their children."""
    keys = doomed.select(key).distinct()
    return (parent.join(keys, key, "left_anti"),
            child.join(keys.withColumnRenamed(key, fk), fk, "left_anti"))
