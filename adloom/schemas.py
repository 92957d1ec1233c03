"""Schemas of the typed tables, and the landing table schemas derived from them."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from adloom.vocabulary import (
    ACTION_BREAKDOWNS,
    ACTION_LISTS,
    ATTRIBUTION_WINDOWS,
    HIERARCHY_IDS,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DECIMAL = DecimalType(18, 6)
SUM_DECIMAL = DecimalType(28, 6)
WIDE_SUM_DECIMAL = DecimalType(31, 6)
DATE = DateType()
# Timestamps are UTC wall-clock values, so results don't depend on the session time zone.
TIMESTAMP_NTZ = TimestampNTZType()
# For undeclared fields, which may be a string, an object or an array depending on the record.
VARIANT = VariantType()
VARIANT_MAP = MapType(STRING, VARIANT)


def struct(*schemas: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``schemas``, followed by the named ``fields``."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def pick(schema: StructType, *names: str) -> StructType:
    """Select the named fields from ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


def string_struct(*names: str) -> StructType:
    """Build a struct of string fields."""
    return struct(**dict.fromkeys(names, STRING))


def to_string_type(dtype: DataType) -> DataType:
    """Recursively convert every leaf type to string, matching how the API sends values."""
    if isinstance(dtype, StructType):
        return struct(**{field.name: to_string_type(field.dataType) for field in dtype})
    if isinstance(dtype, ArrayType):
        return ArrayType(to_string_type(dtype.elementType))
    return STRING


def to_landing_schema(schema: StructType) -> StructType:
    """Derive a landing schema: hierarchy ids keep their type and other leaves become strings."""
    id_columns = ("id", *HIERARCHY_IDS)
    return struct(
        **{
            f.name: f.dataType if f.name in id_columns else to_string_type(f.dataType)
            for f in schema
        }
    )


_BASE_OBJECT_SCHEMA = struct(
    id=LONG,
    updated_time=TIMESTAMP_NTZ,
    created_time=TIMESTAMP_NTZ,
    name=STRING,
    status=STRING,
    effective_status=STRING,
)
_TARGETING_SCHEMA = struct(
    age_min=LONG, age_max=LONG, geo_locations=struct(countries=ArrayType(STRING))
)
_SPECS_TYPE = ArrayType(
    struct(action_type=ArrayType(STRING), target_id=ArrayType(STRING))
)

# Fields requested by default for each entity type.
ENTITY_SCHEMAS = {
    "campaigns": struct(
        _BASE_OBJECT_SCHEMA,
        objective=STRING,
        start_time=TIMESTAMP_NTZ,
        stop_time=TIMESTAMP_NTZ,
        daily_budget=LONG,
        lifetime_budget=LONG,
    ),
    "ad_sets": struct(
        _BASE_OBJECT_SCHEMA,
        campaign_id=LONG,
        start_time=TIMESTAMP_NTZ,
        end_time=TIMESTAMP_NTZ,
        daily_budget=LONG,
        lifetime_budget=LONG,
        optimization_goal=STRING,
        promoted_object=string_struct("page_id", "event_type"),
        billing_event=STRING,
        bid_amount=LONG,
        bid_strategy=STRING,
        targeting=_TARGETING_SCHEMA,
    ),
    "ads": struct(
        _BASE_OBJECT_SCHEMA,
        adset_id=LONG,
        campaign_id=LONG,
        creative=string_struct("id"),
        targeting=_TARGETING_SCHEMA,
        tracking_specs=_SPECS_TYPE,
        conversion_specs=_SPECS_TYPE,
    ),
    "ad_creatives": struct(
        id=STRING,
        name=STRING,
        status=STRING,
        thumbnail_url=STRING,
        object_story_spec=struct(
            page_id=STRING, link_data=string_struct("link", "message")
        ),
        effective_object_story_id=STRING,
        call_to_action_type=STRING,
        object_type=STRING,
        template_url=STRING,
        url_tags=STRING,
        instagram_actor_id=STRING,
        product_set_id=STRING,
    ),
    "leads": struct(
        id=LONG,
        created_time=TIMESTAMP_NTZ,
        ad_id=LONG,
        ad_name=STRING,
        adset_id=LONG,
        adset_name=STRING,
        campaign_id=LONG,
        campaign_name=STRING,
        form_id=STRING,
        field_data=ArrayType(struct(name=STRING, values=ArrayType(STRING))),
    ),
}

# Additional fields requested when looking up a single ad.
AD_LOOKUP_FIELDS = ("name", "effective_status", "preview_link", "review_feedback")

_HIERARCHY_ID_SCHEMA = struct(**dict.fromkeys(HIERARCHY_IDS, LONG))
_ACTION_SCHEMA = struct(
    string_struct(*ACTION_BREAKDOWNS),
    value=DECIMAL,
    **dict.fromkeys(ATTRIBUTION_WINDOWS, DECIMAL)
)

# Default report fields: ids, dates and eleven measures, followed by the four action arrays.
REPORT_SCALAR_SCHEMA = struct(
    _HIERARCHY_ID_SCHEMA,
    date_start=DATE,
    date_stop=DATE,
    reach=LONG,
    impressions=LONG,
    frequency=DECIMAL,
    clicks=LONG,
    unique_clicks=LONG,
    ctr=DECIMAL,
    unique_ctr=DECIMAL,
    cpc=DECIMAL,
    cpm=DECIMAL,
    cpp=DECIMAL,
    spend=DECIMAL,
)
REPORT_SCHEMA = struct(
    REPORT_SCALAR_SCHEMA, **dict.fromkeys(ACTION_LISTS, ArrayType(_ACTION_SCHEMA))
)

# Metadata on every landed row: ingestion order, requested account and the run that fetched it.
LANDING_METADATA_SCHEMA = struct(record_id=LONG, account_id=STRING, load_seq=LONG)

INPUT_SCHEMAS = {
    "tenants": struct(
        string_struct("client_id", "account_id", "database_name"), initial_load_days=INT
    ),
    "ad_accounts": struct(
        list_pos=LONG, id=STRING, account_id=STRING, time_zone=STRING
    ),
    **{
        name: struct(LANDING_METADATA_SCHEMA, to_landing_schema(schema))
        for name, schema in ENTITY_SCHEMAS.items()
    },
    "ad_lookups": struct(
        struct(record_id=LONG, account_id=STRING, ad_id=LONG, error_code=INT),
        string_struct(*AD_LOOKUP_FIELDS),
    ),
    "insights": struct(
        struct(client_id=STRING, account_id=STRING, load_seq=LONG), REPORT_SCHEMA
    ),
    "landed_insights": struct(
        LANDING_METADATA_SCHEMA,
        struct(loaded_at=TIMESTAMP_NTZ),
        to_landing_schema(REPORT_SCHEMA),
    ),
    "report_pages": struct(
        record_id=LONG,
        request_id=LONG,
        account_id=STRING,
        load_seq=LONG,
        preset=STRING,
        report_day=DATE,
        page_no=INT,
        body=STRING,
    ),
    "landing_rejects": struct(
        LANDING_METADATA_SCHEMA, string_struct("table_name", "bad_fields", "text")
    ),
    "api_responses": struct(
        struct(record_id=LONG, request_id=LONG, account_id=STRING, load_seq=LONG),
        string_struct("edge", "object_id", "report_level"),
        struct(since_date=DATE, until_date=DATE, page_no=INT, body=STRING),
    ),
    "ad_events": struct(
        struct(
            event_id=LONG,
            ts=TIMESTAMP_NTZ,
            received_at=TIMESTAMP_NTZ,
            account_id=STRING,
        ),
        _HIERARCHY_ID_SCHEMA,
        struct(
            person_id=LONG, event_type=STRING, amount=DECIMAL, purchase_value=DECIMAL
        ),
        string_struct("age", "gender", "country", "region", "dma"),
        string_struct("publisher_platform", "platform_position", "impression_device"),
        string_struct("action_target_id", "action_destination"),
    ),
}
