"""Shared-link alerts, and how many remain after grouping entities by community."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import create_local_df
from trailsift.operators.communities import LABEL, community_sizes, entity_communities
from trailsift.operators.links import ORG, entity_links, typed_links
from trailsift.operators.periods import (
    BASELINE_FILES,
    in_baseline,
    earliest_periods,
    split_periods,
)
from trailsift.operators.resolution import canonicalize, resolve_entities
from trailsift.scaling import lookup, materialize, top_rows

TOP_COMMUNITIES = 50


def browser_links(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the org-browser link table from an access log. Communities also use IPs, but alerts don't."""
    return entity_links(log, "org_id", "browser_id", keep)


def label_activity(
    activity: DataFrame,
    communities: DataFrame,
    keep_unknown: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate ``activity`` and add the community label of each ``entity_id`` and an ``is_known`` flag.

    Unlabelled entities are dropped, or become singleton communities if ``keep_unknown`` is set.
    """
    how = "left" if keep_unknown else "inner"
    return lookup(
        activity.distinct(), communities, [*by, "entity_id"], how, like=activity
    ).select(
        *activity.columns,
        F.coalesce("label_name", "entity_id").alias("label_name"),
        F.coalesce("label_kind", F.lit(ORG)).alias("label_kind"),
        F.col("label_name").isNotNull().alias("is_known"),
    )


def _fanout(activity: DataFrame, member: Column) -> DataFrame:
    return (
        activity.select("link_id", member.alias("member"))
        .distinct()
        .groupBy("link_id")
        .agg(
            F.count("*").alias("fanout"),
            F.array_join(F.sort_array(F.collect_list("member")), ";").alias("members"),
        )
    )


def entity_fanout(activity: DataFrame) -> DataFrame:
    """Return each link's distinct entity count (``fanout``) and its sorted, semicolon-separated ``members``.

    The list grows with the link's degree; use ``compare_fanout`` to get counts without building it.
    """
    return _fanout(activity, F.col("entity_id"))


def community_fanout(activity: DataFrame) -> DataFrame:
    """Compute fanout like ``entity_fanout``, but over the communities (``kind:name``) of labelled activity."""
    return _fanout(activity, F.concat_ws(":", "label_kind", "label_name"))


def rank_alerts(alerts: DataFrame, by: str, k: int | None = None) -> DataFrame:
    """Rank links by descending column ``by`` as ``fanout_rank``, keeping only the top ``k`` if given."""
    return top_rows(alerts, [F.desc(by), "link_id"], "fanout_rank", k)


def top_communities(communities: DataFrame, k: int = TOP_COMMUNITIES) -> DataFrame:
    """Return the ``k`` largest communities with their ``community_size`` and ``size_rank``."""
    return top_rows(
        community_sizes(communities), [F.desc("community_size"), *LABEL], "size_rank", k
    )


def compare_fanout(
    links: DataFrame, groups: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count each link's entities that appear in ``groups`` (``n_entities``) and their distinct groups (``n_groups``).

    ``groups`` has one row per entity; its remaining columns identify the entity's group.
    """
    join_keys = ["entity_id", *by]
    joined = lookup(
        links.select(*join_keys, "link_id").distinct(), groups, join_keys, like=links
    )
    per_group = joined.groupBy(
        *(name for name in joined.columns if name != "entity_id")
    ).count()
    return per_group.groupBy(*by, "link_id").agg(
        F.sum("count").alias("n_entities"), F.count("*").alias("n_groups")
    )


def shared_link_alerts(comparison: DataFrame, min_entities: int = 2) -> DataFrame:
    """Filter the output of ``compare_fanout`` to links used by at least ``min_entities`` entities."""
    return comparison.filter(F.col("n_entities") >= min_entities)


def efficacy_summary(comparison: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count entity-level ``old_alerts``, group-level ``new_alerts`` and ``improved`` links from ``compare_fanout``.

    A link is improved if it has fewer groups than entities, even if it still raises an alert.
    """
    return comparison.groupBy(*by).agg(
        F.count_if(F.col("n_entities") > 1).alias("old_alerts"),
        F.count_if(F.col("n_groups") > 1).alias("new_alerts"),
        F.count_if(F.col("n_entities") > F.col("n_groups")).alias("improved"),
    )


def alert_efficacy(
    log: DataFrame, duration: int = BASELINE_FILES
) -> tuple[DataFrame, DataFrame]:
    """Return an access log's baseline communities and the shared-browser alerts for its detection period."""
    baseline, detection = split_periods(log, duration)
    communities = entity_communities(typed_links(baseline))
    return communities, shared_link_alerts(
        compare_fanout(browser_links(detection), communities)
    )


def component_efficacy(log: DataFrame, duration: int = BASELINE_FILES) -> DataFrame:
    """Return shared-browser alerts with orgs grouped by connected component of shared baseline IPs and browsers."""
    baseline, detection = split_periods(log, duration)
    pairs = materialize(typed_links(baseline).distinct())
    groups = canonicalize(
        pairs.select("entity_id").distinct(), resolve_entities(pairs)
    ).drop("is_mapped")
    return shared_link_alerts(
        compare_fanout(browser_links(detection), materialize(groups))
    )


def efficacy_by_duration(
    log: DataFrame, durations: Sequence[int] = (1, 3, 5, 7, 9)
) -> DataFrame:
    """Compute ``efficacy_summary`` for each baseline duration. The log is read once and all durations run together."""
    durations = sorted(set(durations))
    periods = earliest_periods(log, durations[-1])
    # A row belongs to the shortest baseline that includes its file, and to every longer one.
    min_duration = F.coalesce(
        *(F.when(in_baseline(periods[:n]), n) for n in durations),
        F.lit(durations[-1] + 1),
    )
    pairs = materialize(
        typed_links(log.withColumn("entry", min_duration), keep=["entry"])
        .groupBy("entity_id", "link_kind", "link_id")
        .agg(F.min("entry").alias("first_entry"), F.max("entry").alias("last_entry"))
    )
    exploded_durations = F.explode(F.lit(durations))
    baselines = pairs.withColumn("duration", exploded_durations).filter(
        F.col("first_entry") <= F.col("duration")
    )
    communities = entity_communities(baselines, by=["duration"], are_distinct=True)
    # Skip browsers with only one org in the longest detection period, since they cannot affect any count.
    detection_pairs = pairs.filter(
        (F.col("link_kind") == "browserId") & (F.col("last_entry") > durations[0])
    )
    shared = materialize(
        detection_pairs.groupBy("link_id")
        .count()
        .filter(F.col("count") > 1)
        .select("link_id")
    )
    browsers = lookup(detection_pairs, shared, "link_id", "left_semi").withColumn(
        "duration", exploded_durations
    )
    browsers = materialize(browsers.filter(F.col("last_entry") > F.col("duration")))
    comparison = compare_fanout(browsers, communities, by=["duration"])
    placeholder_rows = create_local_df(
        log.sparkSession, [(n,) for n in durations], "duration int"
    )
    return efficacy_summary(
        comparison.unionByName(placeholder_rows, allowMissingColumns=True),
        by=["duration"],
    )
