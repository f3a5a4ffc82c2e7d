"""The ad funnel: stage conditions of one event and the report measures.

Stages overlap; the bid and win stages ignore ``requestmode``:

    raw_requests    requestmode = 1 and processnode >= 1
    valid_requests  requestmode = 1 and processnode >= 2
    ad_requests     requestmode = 1 and processnode = 3
    bids            iseffective, isbilling and isbid all 1
    wins            a bid with iswin = 1 and adorderid <> 0
    impressions     requestmode = 2 and iseffective = 1
    clicks          requestmode = 3 and iseffective = 1
    billed_wins     iseffective, isbilling and iswin all 1
    ad_spend        sum of winprice / 1000 over billed wins
    ad_cost         sum of adpayment / 1000 over billed wins

Prices that ``decimal(18,6)`` holds exactly are summed as such, so that the total
does not depend on the order in which partitions are added. All other prices
(very large or fine ones, infinities, NaN) are summed as doubles and added at the
end. Money is reported as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_MEASURES = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "impressions", "clicks", "billed_wins",
]
MONEY_MEASURES = [("ad_spend", "winprice"), ("ad_cost", "adpayment")]
MEASURES = COUNT_MEASURES + [m for m, _ in MONEY_MEASURES]

# Per-event flag names, in report order.
FLAG_NAMES = [
    "raw_request", "valid_request", "ad_request", "bid", "win",
    "impression", "click", "billed_win",
]

_MONEY_TYPE = "decimal(18,6)"


def stage_conditions() -> dict[str, Column]:
    """Boolean condition of each counted stage, keyed by measure name."""
    rm, pn = F.col("requestmode"), F.col("processnode")
    eff, bill = F.col("iseffective") == 1, F.col("isbilling") == 1
    bid = eff & bill & (F.col("isbid") == 1)
    return {
        "raw_requests": (rm == 1) & (pn >= 1),
        "valid_requests": (rm == 1) & (pn >= 2),
        "ad_requests": (rm == 1) & (pn == 3),
        "bids": bid,
        "wins": bid & (F.col("iswin") == 1) & (F.col("adorderid") != 0),
        "impressions": (rm == 2) & eff,
        "clicks": (rm == 3) & eff,
        "billed_wins": eff & bill & (F.col("iswin") == 1),
    }


def funnel_columns() -> list[str]:
    """Columns of the event table that the funnel reads."""
    return [
        "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
        "adorderid", "winprice", "adpayment",
    ]


def partial_aggs() -> list[Column]:
    """Re-addable aggregates: stage counts, exact money sums (``*_units``) and sums of other prices (``*_rest``)."""
    conds = stage_conditions()
    aggs = [F.count_if(conds[m]).alias(m) for m in COUNT_MEASURES]
    billed = conds["billed_wins"]
    for measure, price in MONEY_MEASURES:
        aggs += money_sums(measure, F.when(billed, F.col(price)))
    return aggs


def money_sums(measure: str, price: Column) -> list[Column]:
    """The two sums of ``price`` that ``money`` turns into an amount."""
    units = price.try_cast(_MONEY_TYPE)
    exact = F.coalesce(units.cast("double") == price, F.lit(False))
    return [F.sum(F.when(exact, units)).alias(f"{measure}_units"), F.sum(F.when(~exact, price)).alias(f"{measure}_rest")]


def money(measure: str) -> Column:
    """An amount from its two sums; prices are per thousand."""
    units = F.coalesce(F.col(f"{measure}_units"), F.lit(0).cast(_MONEY_TYPE))
    rest = F.coalesce(F.col(f"{measure}_rest"), F.lit(0.0))
    return ((units / F.lit(1000)).cast("double") + rest / F.lit(1000)).alias(measure)


def merge_aggs() -> list[Column]:
    """Aggregates that add partial results of ``partial_aggs`` together."""
    aggs = [F.sum(m).alias(m) for m in COUNT_MEASURES]
    aggs += [F.sum(c).alias(c) for m, _ in MONEY_MEASURES for c in (f"{m}_units", f"{m}_rest")]
    return aggs


def finish_columns() -> list[Column]:
    """Turns partial results into the report measures (counts, then money)."""
    cols = [F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in COUNT_MEASURES]
    return cols + [money(m) for m, _ in MONEY_MEASURES]


def event_flags() -> list[Column]:
    """One 0/1 int column per stage, then the event's spend and cost."""
    conds = stage_conditions()
    cols = [
        F.when(conds[m], 1).otherwise(0).alias(flag)
        for m, flag in zip(COUNT_MEASURES, FLAG_NAMES)
    ]
    billed = conds["billed_wins"]
    cols.append(F.when(billed, F.col("winprice") / 1000).otherwise(0.0).alias("spend"))
    cols.append(F.when(billed, F.col("adpayment") / 1000).otherwise(0.0).alias("cost"))
    return cols


def device_label() -> Column:
    """Device class by ``devicetype``: 1 phone, 2 tablet, else other (in Chinese)."""
    dt = F.col("devicetype")
    return F.when(dt == 1, "手机").when(dt == 2, "平板").otherwise("其他")


def os_label() -> Column:
    """Operating system by ``client``: 1 android, 2 ios, else others."""
    c = F.col("client")
    return F.when(c == 1, "android").when(c == 2, "ios").otherwise("others")
