"""Profile tag rules for one event.

Every tag an event yields has weight 1; a device's weight for a tag is the
number of its events carrying it. Nulls read as '' or 0 and values are used
untrimmed:

    LC<nn>      ad slot type, zero-padded to two digits, when >= 0
    LN<name>    ad slot type name, when not blank
    CN<id>      ad platform provider id, always (CN0 included)
    D0001000x   client 1 / 2 / 3 give x = 1 / 2 / 3, anything else 4
    D0002000x   network name, any case: wifi 1, 4g 2, 3g 3, 2g 4, else 5
    D0003000x   carrier name, exact: 移动 1, 联通 2, 电信 3, else 4
    ZP<name>    province, when not blank
    ZC<name>    city, when not blank
    K<word>     each '|'-separated keyword of 3 to 8 characters that is not a
                stop word; only when the keywords hold a '|'

The fixed tags have distinct prefixes, so they never repeat within an event.
Keyword tags are the only ones that can; ``keyword_tokens`` de-duplicates them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import not_blank

KEYWORD_PREFIX = "K"
MIN_KEYWORD_CHARS = 3
MAX_KEYWORD_CHARS = 8

# Operating-system tag by client code; other codes get the last tag.
OS_TAGS = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER = "D00010004"
# Network tag by lower-cased network name; other names get the last tag.
NETWORK_TAGS = {"wifi": "D00020001", "4g": "D00020002", "3g": "D00020003", "2g": "D00020004"}
NETWORK_OTHER = "D00020005"
# Carrier tag by exact carrier name (China Mobile, Unicom, Telecom).
CARRIER_TAGS = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"


def _lookup(value: Column, table: dict, other: str) -> Column:
    expr = None
    for key, tag in table.items():
        expr = F.when(value == F.lit(key), tag) if expr is None else expr.when(value == F.lit(key), tag)
    return expr.otherwise(other)


def fixed_tags() -> Column:
    """Array of the event's slot, channel, device and region tags."""
    slot_type = F.coalesce(F.col("adspacetype"), F.lit(0))
    slot_name = F.coalesce(F.col("adspacetypename"), F.lit(""))
    province = F.coalesce(F.col("provincename"), F.lit(""))
    city = F.coalesce(F.col("cityname"), F.lit(""))
    provider = F.coalesce(F.col("adplatformproviderid"), F.lit(0))
    return F.array_compact(
        F.array(
            F.when(slot_type >= 0, F.format_string("LC%02d", slot_type)),
            F.when(not_blank(slot_name), F.concat(F.lit("LN"), slot_name)),
            F.concat(F.lit("CN"), provider.cast("string")),
            _lookup(F.coalesce(F.col("client"), F.lit(0)), OS_TAGS, OS_OTHER),
            _lookup(F.lower(F.coalesce(F.col("networkmannername"), F.lit(""))), NETWORK_TAGS, NETWORK_OTHER),
            _lookup(F.coalesce(F.col("ispname"), F.lit("")), CARRIER_TAGS, CARRIER_OTHER),
            F.when(not_blank(province), F.concat(F.lit("ZP"), province)),
            F.when(not_blank(city), F.concat(F.lit("ZC"), city)),
        )
    )


def keyword_tokens() -> Column:
    """Distinct keyword tokens of fitting length, before stop words are removed.

    Only keywords holding a '|' yield tokens; a lone keyword yields none.
    """
    kw = F.coalesce(F.col("keywords"), F.lit(""))
    tokens = F.filter(
        F.split(kw, r"\|", -1),
        lambda t: F.char_length(t).between(MIN_KEYWORD_CHARS, MAX_KEYWORD_CHARS),
    )
    return F.when(kw.contains("|"), F.array_distinct(tokens)).otherwise(
        F.array().cast("array<string>")
    )


def keyword_tags() -> Column:
    """Keyword tokens with the tag prefix, before stop words are removed."""
    return F.transform(keyword_tokens(), lambda t: F.concat(F.lit(KEYWORD_PREFIX), t))


def all_tag_candidates() -> Column:
    """Fixed tags followed by prefixed keyword tokens; stop words still inside."""
    return F.concat(fixed_tags(), keyword_tags())
