"""Column layout of the ad event log.

The log has 85 comma-separated fields in a fixed order; the typed table keeps
the same names and order. Spellings such as ``adppprice`` and ``uuidunknow``
are the log's own.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 log fields in file order, each with its stored type.
_AD_EVENT_LAYOUT = """
sessionid string
advertisersid int
adorderid int
adcreativeid int
adplatformproviderid int
sdkversion string
adplatformkey string
putinmodeltype int
requestmode int
adprice double
adppprice double
requestdate string
ip string
appid string
appname string
uuid string
device string
client int
osversion string
density string
pw int
ph int
long string
lat string
provincename string
cityname string
ispid int
ispname string
networkmannerid int
networkmannername string
iseffective int
isbilling int
adspacetype int
adspacetypename string
devicetype int
processnode int
apptype int
district string
paymode int
isbid int
bidprice double
winprice double
iswin int
cur string
rate double
cnywinprice double
imei string
mac string
idfa string
openudid string
androidid string
rtbprovince string
rtbcity string
rtbdistrict string
rtbstreet string
storeurl string
realip string
isqualityapp int
bidfloor double
aw int
ah int
imeimd5 string
macmd5 string
idfamd5 string
openudidmd5 string
androididmd5 string
imeisha1 string
macsha1 string
idfasha1 string
openudidsha1 string
androididsha1 string
uuidunknow string
userid string
iptype int
initbidprice double
adpayment double
agentrate double
lomarkrate double
adxrate double
title string
keywords string
tagid string
callbackdate string
channelid string
mediatype int
"""

AD_EVENT_FIELDS: list[tuple[str, str]] = [
    (name, kind) for name, kind in (line.split() for line in _AD_EVENT_LAYOUT.strip().splitlines())
]

N_LOG_FIELDS = len(AD_EVENT_FIELDS)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

AD_EVENT_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in AD_EVENT_FIELDS]
)

NUMERIC_FIELDS: list[tuple[int, str, str]] = [
    (pos, name, kind) for pos, (name, kind) in enumerate(AD_EVENT_FIELDS) if kind != "string"
]

# Device-id columns in the order that decides a device's user key: raw ids,
# then their MD5 digests, then their SHA-1 digests (idfa before mac there).
ID_COLUMNS: list[str] = [
    "imei", "mac", "idfa", "openudid", "androidid",
    "imeimd5", "macmd5", "idfamd5", "openudidmd5", "androididmd5",
    "imeisha1", "idfasha1", "macsha1", "openudidsha1", "androididsha1",
]

STOP_WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType(), True)])

PROFILE_TAGS_TYPE = T.ArrayType(
    T.StructType([T.StructField("tag", T.StringType(), True), T.StructField("weight", T.LongType(), True)])
)

PROFILE_STORE_SCHEMA = T.StructType(
    [
        T.StructField("user_key", T.StringType(), True),
        T.StructField("family", T.StringType(), True),
        T.StructField("tags", PROFILE_TAGS_TYPE, True),
        T.StructField("version", T.LongType(), True),
    ]
)
