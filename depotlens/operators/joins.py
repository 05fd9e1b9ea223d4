"""Join operators Spark does not name directly.

All are compositions of equi-joins, range residuals and windows, so Catalyst
plans them (hash, sort-merge or, for a side under the broadcast threshold,
broadcast) and adaptive execution splits skewed key partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .windows import top1_per_key


def version_intervals(versions: DataFrame, keys: Sequence[str], start: str,
                      tie_breakers: Sequence[Column], end_name: str = "_valid_to") -> DataFrame:
    """Effective-dated versions as half-open intervals [start, next start).

    Versions that share a start are resolved first: only the one ranked first
    by ``tie_breakers`` survives.  The last version is open-ended (null end).
    The window runs over a dimension, partitioned by its key.
    """
    one_per_start = top1_per_key(versions, [*keys, start], tie_breakers)
    w = Window.partitionBy(*keys).orderBy(F.col(start))
    return one_per_start.withColumn(end_name, F.lead(F.col(start)).over(w))


def as_of_join(facts: DataFrame, versions: DataFrame, fact_keys: Sequence[str],
               version_keys: Sequence[str], at: Column, start: str,
               tie_breakers: Sequence[Column], how: str = "left") -> DataFrame:
    """Attach to each fact row the version in force at ``at``.

    In force: the latest ``start`` at or before ``at``; versions sharing a
    start are ranked by ``tie_breakers``.  Implemented as an interval join, so
    every fact row meets at most one version and no window runs over facts.
    ``version_keys`` name the key columns of ``versions`` matching
    ``fact_keys`` of ``facts``; version columns keep their names.
    """
    iv = version_intervals(versions, version_keys, start, tie_breakers)
    cond = [facts[f] == iv[v] for f, v in zip(fact_keys, version_keys)]
    cond.append(iv[start] <= at)
    cond.append(iv["_valid_to"].isNull() | (at < iv["_valid_to"]))
    joined = facts.join(iv, cond, how)
    return joined.drop(*[iv[v] for v in version_keys if v not in fact_keys]).drop("_valid_to")


def with_rule_lists(left: DataFrame, rules: DataFrame, keys: Sequence[tuple[str, str]], order: Sequence[str],
                    name: str) -> DataFrame:
    """Attach to each row the list ``name`` of all rules with its keys, highest ``order`` first.

    ``keys`` pairs columns of ``left`` with columns of ``rules``.  The lists
    are built from the rule table, one per key, so they are as long as one
    key's rules; a row then finds its rule in its own list (see
    :func:`first_in_band`), and nothing is shuffled or ranked per row of
    ``left``.  A row without rules gets null.
    """
    rule_keys = [r for _, r in keys]
    rule = F.struct(*order, *[c for c in rules.columns if c not in (*order, *rule_keys)])
    lists = rules.groupBy(*[F.col(r).alias(f"_k_{r}") for r in rule_keys]).agg(
        F.sort_array(F.collect_list(rule), asc=False).alias(name))
    cond = [left[k] == lists[f"_k_{r}"] for k, r in keys]
    return left.join(lists, cond, "left").drop(*[f"_k_{r}" for r in rule_keys])


def first_in_band(rules: str, value: str, low: str, high: str,
                  also: Callable[[Column], Column] = lambda rule: F.lit(True)) -> Column:
    """The first rule of a list whose inclusive band [low, high] holds ``value`` and that passes ``also``, else null."""
    fits = F.filter(rules, lambda r: (r[low] <= F.col(value)) & (F.col(value) <= r[high]) & also(r))
    return F.get(fits, F.lit(0))


def membership_flag(df: DataFrame, members: DataFrame, df_key: Column, member_key: str,
                    flag: str) -> DataFrame:
    """Boolean column telling whether ``df_key`` is among the members' keys."""
    keys = members.select(F.col(member_key).alias("_member_key")).distinct()
    out = df.join(keys, df_key == keys["_member_key"], "left")
    return out.withColumn(flag, F.col("_member_key").isNotNull()).drop("_member_key")


def alternate_key_match(values: DataFrame, value_col: str, master: DataFrame,
                        primary: str, alternate: str, out_key: str, matched_by: str,
                        primary_label: str = "CODE", alternate_label: str = "OLD_CODE") -> DataFrame:
    """Resolve a code through the master's current code, else its legacy code.

    ``master`` must hold one row per ``primary``.  Both lookups are equi-joins
    (no OR in the join condition); the current code wins when both match.
    """
    by_code = master.select(F.col(primary).alias("_code_hit")).distinct()
    by_old = (master.where(F.col(alternate).isNotNull())
              .groupBy(F.col(alternate).alias("_old_key"))
              .agg(F.min(primary).alias("_old_hit")))
    out = (values.join(by_code, values[value_col] == by_code["_code_hit"], "left")
           .join(by_old, values[value_col] == by_old["_old_key"], "left"))
    return (out.withColumn(out_key, F.coalesce("_code_hit", "_old_hit"))
            .withColumn(matched_by, F.when(F.col("_code_hit").isNotNull(), F.lit(primary_label))
                        .when(F.col("_old_hit").isNotNull(), F.lit(alternate_label)))
            .drop("_code_hit", "_old_hit", "_old_key"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key.

    The output has one copy of each key column (the left one, or the right one
    for rows only the right side has).
    """
    if how == "full":
        return full_join_coalesce(left, right, keys)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def full_join_coalesce(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Align two facts on their keys with a null-safe full outer join.

    Output keys are coalesced from both sides, so a key present on either side
    appears once, including a null key.  Aggregate each side to the key first:
    the join then never multiplies rows.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    out = left.join(r, cond, "full")
    others = [c for c in out.columns if c not in keys and not c.startswith("_r_")]
    return out.select(*[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys], *others)


def wildcard_lookup(left: DataFrame, rules: DataFrame, row_key: str, exact: Sequence[tuple[str, str]],
                    optional: Sequence[tuple[str, str]], order: Sequence[Column],
                    extra: Column | None = None) -> DataFrame:
    """For each left row, the best matching rule, or nulls when none matches.

    ``exact`` rule keys must equal the row's; each ``optional`` rule key
    matches an equal value or, when null or blank, any value.  Rules matching
    more optional keys exactly win, then ``order`` decides.  ``_specificity``
    holds the number of optional keys matched exactly.  ``row_key`` must
    identify left rows; the ranking is a top-1 per row, limited before the
    shuffle.
    """
    cond = [left[lk] == rules[rk] for lk, rk in exact]
    specificity = F.lit(0)
    for lk, rk in optional:
        blank = rules[rk].isNull() | (F.trim(rules[rk]) == "")
        cond.append(blank | (rules[rk] == left[lk]))
        specificity = specificity + F.when(~blank & (rules[rk] == left[lk]), 1).otherwise(0)
    if extra is not None:
        cond.append(extra)
    candidates = left.join(rules, cond, "left").withColumn("_specificity", specificity)
    return top1_per_key(candidates, [row_key], [F.col("_specificity").desc_nulls_last(), *order])


def version_at(versions: DataFrame, keys: Sequence[str], start: str, at: Column,
               tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """Per key, the version in force at a fixed moment: the latest ``start``
    not after ``at`` (ties ranked by ``tie_breakers``)."""
    current = versions.where(F.col(start) <= at)
    return top1_per_key(current, list(keys), [F.col(start).desc(), *tie_breakers])
