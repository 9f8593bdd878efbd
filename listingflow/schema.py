"""Schemas of the listing feed: the topic's message envelope, the 44-field
listing payload and the typed listing table that feeds the producer."""

from pyspark.sql import types as T

# The 44 payload fields in producer order, with the type the statistics job
# reads them as. Dotted names are flat keys, not nested objects.
LISTING_FIELDS = [
    ("timestamp", T.TimestampType()),
    ("zpid", T.StringType()),
    ("homeStatus", T.StringType()),
    ("detailUrl", T.StringType()),
    ("address", T.StringType()),
    ("streetAddress", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("country", T.StringType()),
    ("zipcode", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("homeType", T.StringType()),
    ("price", T.DoubleType()),
    ("currency", T.StringType()),
    ("zestimate", T.IntegerType()),
    ("rentZestimate", T.IntegerType()),
    ("taxAssessedValue", T.IntegerType()),
    ("lotAreaValue", T.DoubleType()),
    ("lotAreaUnit", T.StringType()),
    ("bathrooms", T.IntegerType()),
    ("bedrooms", T.IntegerType()),
    ("livingArea", T.IntegerType()),
    ("daysOnZillow", T.IntegerType()),
    ("isFeatured", T.BooleanType()),
    ("isPreforeclosureAuction", T.BooleanType()),
    ("timeOnZillow", T.IntegerType()),
    ("isNonOwnerOccupied", T.BooleanType()),
    ("isPremierBuilder", T.BooleanType()),
    ("isZillowOwned", T.BooleanType()),
    ("isShowcaseListing", T.BooleanType()),
    ("imgSrc", T.StringType()),
    ("hasImage", T.BooleanType()),
    ("brokerName", T.StringType()),
    ("listingSubType.is_FSBA", T.BooleanType()),
    ("priceChange", T.IntegerType()),
    ("datePriceChanged", T.LongType()),
    ("openHouse", T.StringType()),
    ("priceReduction", T.StringType()),
    ("unit", T.StringType()),
    ("listingSubType.is_openHouse", T.BooleanType()),
    ("newConstructionType", T.StringType()),
    ("listingSubType.is_newHome", T.BooleanType()),
    ("videoCount", T.IntegerType()),
]

FIELD_NAMES = [name for name, _ in LISTING_FIELDS]
FIELD_TYPES = dict(LISTING_FIELDS)

# Fields the producer computes from others rather than reading them from the
# typed listing table.
DERIVED_FIELDS = ["detailUrl", "address", "rentZestimate", "taxAssessedValue"]

# Kafka-style envelope of one topic message.
FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

ENVELOPE_COLUMNS = ["topic", "partition", "offset", "broker_ts"]

# Legacy JSON Lines archive, one row per line.
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

GROUP_OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

CITIES_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def _snake(name: str) -> str:
    if name == "timestamp":
        return "event_time"
    if name.startswith("listingSubType.is_"):
        return "sub_type_is_" + _snake(name[len("listingSubType.is_"):])
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0 and not name[i - 1].isupper():
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


# Typed listing table column for each non-derived payload field, in order:
# the payload key in snake case, `timestamp` as `event_time`.
SOURCE_COLUMN_OF = {f: _snake(f) for f in FIELD_NAMES if f not in DERIVED_FIELDS}
SOURCE_COLUMNS = list(SOURCE_COLUMN_OF.values())

# The typed table keeps ZIP codes and ids as text, prices as doubles and the
# price-change date as epoch milliseconds.
SOURCE_TYPES = {SOURCE_COLUMN_OF[f]: FIELD_TYPES[f] for f in SOURCE_COLUMN_OF}
SOURCE_SCHEMA = T.StructType([T.StructField(c, SOURCE_TYPES[c]) for c in SOURCE_COLUMNS])
