"""Names and limits defined by the ads API."""

from collections.abc import Collection, Iterable

# ID columns below the account level, from the top of the hierarchy down.
HIERARCHY_IDS = ("campaign_id", "adset_id", "ad_id")

# Unique key of a report row within an account. IDs are compared with null-safe equality.
FACT_KEY = (*HIERARCHY_IDS, "date_start")

# Additive measures included in fact summaries.
CORE_MEASURES = ("reach", "impressions", "clicks", "spend")

# Report levels and the ID columns that each one groups by.
LEVELS = {
    "account": (),
    "campaign": HIERARCHY_IDS[:1],
    "adset": HIERARCHY_IDS[:2],
    "ad": HIERARCHY_IDS,
}

HOUR_DIMENSION = "hourly_stats_aggregated_by_advertiser_time_zone"

# Breakdown presets and their dimensions, in order.
PRESETS = {
    "ads_insights": (),
    "ads_insights_age_and_gender": ("age", "gender"),
    "ads_insights_country": ("country",),
    "ads_insights_platform_and_device": (
        "publisher_platform",
        "platform_position",
        "impression_device",
    ),
    "ads_insights_region": ("region",),
    "ads_insights_dma": ("dma",),
    "ads_insights_hourly_advertiser": (HOUR_DIMENSION,),
}
DIMENSIONS = tuple(name for names in PRESETS.values() for name in names)

# Generic dimension columns used when several presets share one result.
DIMENSION_SLOTS = ("dim1", "dim2", "dim3")

# List-valued report fields, their breakdown keys and their attribution windows.
ACTION_LISTS = ("actions", "action_values", "cost_per_action_type", "website_ctr")
ACTION_BREAKDOWNS = ("action_type", "action_target_id", "action_destination")
ATTRIBUTION_WINDOWS = (
    "1d_click",
    "7d_click",
    "28d_click",
    "1d_view",
    "7d_view",
    "28d_view",
)

# Attribution window column names that need no quoting in SQL, such as click_7d.
WINDOW_COLUMNS = {
    name: "_".join(reversed(name.split("_"))) for name in ATTRIBUTION_WINDOWS
}

# How far back the API serves reports.
RETENTION_MONTHS = 37


def validate_choices(
    kind: str, selected: Iterable[str], allowed: Collection[str]
) -> None:
    """Raise ``ValueError`` if any selected name is not in ``allowed``."""
    unknown = [name for name in selected if name not in allowed]
    if unknown:
        raise ValueError(
            f"unknown {kind} {', '.join(unknown)}; choose from {', '.join(allowed)}"
        )


def level_ids(level: str) -> tuple[str, ...]:
    """Return the hierarchy ID columns that a report level groups by."""
    validate_choices("level", [level], LEVELS)
    return LEVELS[level]


def preset_dimensions(preset: str) -> tuple[str, ...]:
    """Return the dimensions of a breakdown preset."""
    validate_choices("preset", [preset], PRESETS)
    return PRESETS[preset]
