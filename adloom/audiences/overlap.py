"""Exact audience overlap between pairs of campaigns in an account.

This is a set-overlap join with a prefix filter (Chaudhuri et al., "A primitive operator for
similarity joins in data cleaning", 2006). It avoids both a cross join of campaigns and the pair
explosion caused by a bot seen in many campaigns. Each campaign's prefix excludes the member who
appears in the most campaigns, since a pair that shares two people is still found through the
other one. The excluded member is then checked against the candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from adloom.audiences.reach import filter_identified_impressions
from adloom.functions.events import CAMPAIGN_KEY, JOURNEY_KEY, PERSON_KEY
from adloom.functions.numbers import safe_ratio
from adloom.operators.keyed import null_safe_join, with_group_aggregates
from adloom.runtime import stage_dataframe

CAMPAIGNS_PER_BLOCK = 64

_CAMPAIGN_PAIR_KEY = ("account_id", "campaign_a", "campaign_b")


def audience_overlap(
    events: DataFrame, tile_campaigns: int = CAMPAIGNS_PER_BLOCK
) -> DataFrame:
    """Compute reach, overlap and Jaccard index for campaign pairs sharing at least two people."""
    members = filter_identified_impressions(events).select(*JOURNEY_KEY).distinct()
    members = with_group_aggregates(members, PERSON_KEY, expr("count(*) AS breadth"))
    members = stage_dataframe(members, "audiences")
    campaign_stats = members.groupBy(*CAMPAIGN_KEY).agg(
        expr("count(*) AS reach"), expr("max(struct(breadth, person_id)) AS aside")
    )
    shared_members = members.filter("breadth > 1")
    prefixes = null_safe_join(shared_members, campaign_stats, CAMPAIGN_KEY).filter(
        "person_id != aside.person_id"
    )

    pairs = _count_prefix_overlap(prefixes, tile_campaigns)
    for side in "ab":
        side_stats = campaign_stats.toDF(
            "account_id", f"campaign_{side}", f"reach_{side}", f"aside_{side}"
        )
        pairs = null_safe_join(pairs, side_stats, ["account_id", f"campaign_{side}"])
    # Of the two excluded members, only the one in fewer campaigns can be in the other audience.
    probes = pairs.selectExpr(
        "*",
        "least(aside_a, aside_b).person_id AS person_id",
        "if(aside_a <= aside_b, campaign_b, campaign_a) AS campaign_id",
    )
    overlap_counts = null_safe_join(
        probes, shared_members, JOURNEY_KEY, "left"
    ).selectExpr(
        *_CAMPAIGN_PAIR_KEY,
        "reach_a",
        "reach_b",
        "people + int(breadth IS NOT NULL) AS shared_people",
    )
    jaccard = safe_ratio("shared_people", "reach_a + reach_b - shared_people")
    return overlap_counts.filter("shared_people >= 2").withColumn("jaccard", jaccard)


def _count_prefix_overlap(prefixes: DataFrame, tile_campaigns: int) -> DataFrame:
    """Count the ``people`` in ``prefixes`` shared by each pair of campaigns.

    A person's campaigns are hashed into blocks of about ``tile_campaigns``, and each pair of blocks
    forms a tile. This keeps arrays small and spreads skewed person keys across the cluster. Most
    people have a single tile. Identical tiles are grouped across people and exploded only once.
    """
    num_blocks_expr = f"int(ceil(breadth / {tile_campaigns}))"
    block_assignments = prefixes.selectExpr(
        *JOURNEY_KEY,
        f"pmod(hash(campaign_id), {num_blocks_expr}) AS block",
        f"explode(sequence(0, {num_blocks_expr} - 1)) AS partner",
    )
    tile_key = [least("block", "partner"), greatest("block", "partner")]
    tiles = block_assignments.groupBy(*PERSON_KEY, *tile_key).agg(
        expr(
            "sort_array(collect_list(campaign_id) FILTER (WHERE block <= partner)) AS lows"
        ),
        expr(
            "sort_array(collect_list(campaign_id) FILTER (WHERE block > partner)) AS highs"
        ),
        expr("any(block = partner) AS diagonal"),
    )
    return (
        tiles.filter("size(lows) + size(highs) > 1")
        .groupBy("account_id", "lows", "highs", "diagonal")
        .count()
        .selectExpr("*", "posexplode(lows) AS (pos, one)")
        .selectExpr("*", "explode(if(diagonal, slice(lows, 1, pos), highs)) AS other")
        .groupBy(
            "account_id",
            least("one", "other").alias("campaign_a"),
            greatest("one", "other").alias("campaign_b"),
        )
        .agg(F.sum("count").alias("people"))
    )
