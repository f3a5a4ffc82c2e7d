"""Building small event tables for tests: unspecified columns are '' or 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.schema import AD_EVENT_FIELDS, AD_EVENT_SCHEMA

_DEFAULTS = {"string": "", "int": 0, "double": 0.0}


def events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A typed event table from partial rows; an explicit None stays null."""
    full = []
    for r in rows:
        unknown = set(r) - {name for name, _ in AD_EVENT_FIELDS}
        assert not unknown, unknown
        full.append(
            tuple(
                r[name] if name in r else _DEFAULTS[kind]
                for name, kind in AD_EVENT_FIELDS
            )
        )
    return spark.createDataFrame(full, AD_EVENT_SCHEMA)


def stop_words(spark: SparkSession, words: list[str]) -> DataFrame:
    return spark.createDataFrame([(w,) for w in words], "word string")


# The stop list of the hand-worked cases: one repeat, one trailing space, one ''.
STOP_WORDS = ["电视剧", "电影", "综艺", "电视剧", "新闻 ", "", "ab", "体育", "动漫", "少儿"]

# Five hand-worked events, made up for the tests, covering every funnel stage,
# the id priority, the keyword rules and the slot-type edge cases.
HAND_EVENTS = [
    {"sessionid": "r1", "imei": "A", "provincename": "北京市", "cityname": "北京市",
     "requestmode": 1, "processnode": 3, "iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1,
     "adorderid": 7, "winprice": 2000.0, "adpayment": 1500.0, "client": 1, "networkmannername": "Wifi",
     "ispname": "移动", "adspacetype": 1, "adspacetypename": "banner", "adplatformproviderid": 100001,
     "keywords": "言情剧|电视剧|言情剧|ab"},
    {"sessionid": "r2", "imei": "A", "mac": "M", "provincename": "北京市", "cityname": "北京市",
     "requestmode": 2, "iseffective": 1, "isbilling": 1, "iswin": 1,
     "adorderid": 7, "winprice": 1000.0, "adpayment": 500.0, "client": 1, "networkmannername": "4g",
     "ispname": "移动", "adspacetype": 100, "adplatformproviderid": 100001, "keywords": "言情剧"},
    {"sessionid": "r3", "macsha1": "S", "provincename": "广东省", "cityname": "深圳市",
     "requestmode": 1, "processnode": 2, "iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1,
     "winprice": 500.0, "adpayment": 250.0, "client": 2, "networkmannername": "3G",
     "ispname": "联通", "adspacetype": 9, "adplatformproviderid": 100002,
     "keywords": "abcdefgh|abcdefghi|"},
    {"sessionid": "r4", "imei": " ", "provincename": "广东省", "cityname": "深圳市",
     "requestmode": 3, "iseffective": 1},
    {"sessionid": "r5", "idfasha1": "D", "macsha1": "S", "provincename": "广东省",
     "requestmode": 1, "processnode": 1, "isbilling": 1, "isbid": 1, "iswin": 1,
     "adorderid": 7, "winprice": 9000.0, "adpayment": 9000.0, "client": 3, "networkmannername": "2G",
     "ispname": "电信", "adspacetype": -1},
]
