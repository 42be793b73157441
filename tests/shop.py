"""Test data for a fictional bicycle repair chain: 16 sales across a table, two files and a feed."""

import json
import os
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans.ingestion import Sources
from tallyflow.sources.feed import HttpFeed
from tallyflow.sources.inbox import FolderInbox
from tallyflow.sources.outbox import ParquetOutbox
from tests.support import at, table

TABLE_SALES = [
    ("t1", "Norport", "Ada", "48.00", "DB"),
    ("t2", "Norport", "Ada", "35.75", " "),
    ("t3", "Norport", "Bo", "120.00", "DB"),
    ("t4", "Norport", "Bo", "-45.00", "DB"),
    ("t5", "Reed", "Cy", "19.75", "TILL"),
    ("t6", "Reed", "Bo", "12.50", "DB"),
]
CSV_FILE = """saleId,city,salesman,amount,eventTime
c1,Reed,Dana,7.25,2026-05-29T07:41:12+02:00
c1,Reed,Dana,7.25,2026-05-29T07:41:12+02:00
c2,Fort,Eli,64,2026-05-29T16:20:45Z
c3,Fort,Dana,64.00,yesterday
,Évry,Eli,3.25,2026-05-30T13:02:09Z
"""
JSON_SALES = [
    ("j1", "Évry", "Eli", 22),
    ("j2", "Reed", "Dana", 4.5),
    ("j3", "Norport", "Cy", 9),
]
FEED_SALES = [("w1", "Norport", "Ada", 61), ("w2", "Évry", "Cy", 25)]

CITY_LEADERS = [
    # Dana and Eli tie at 64; ties are broken by name in ascending order.
    ("Fort", "Dana", "FS", 64),
    # Ada's two table rows sum to more than Bo's net total after the refund.
    ("Norport", "Ada", "DB", 48 + 35.75),
    # Dana's duplicate line counts twice, but 7.25 + 7.25 + 4.50 is still below Cy's total.
    ("Reed", "Cy", "TILL", 19.75),
    # Both files aggregate under source FS, which puts Eli ahead of Cy's 25.
    ("Évry", "Eli", "FS", 3.25 + 22),
]
# The runners-up are Bo with 87.50, Ada with 83.75 from the table, and Dana with 83.
COUNTRY_LEADER = (1, "Eli", "FS", 64 + 3.25 + 22)
TOTAL_AMOUNT = 458.25


def to_json_array(sales: list[tuple]) -> str:
    fields = ("saleId", "city", "salesman", "amount")
    return json.dumps([dict(zip(fields, sale)) for sale in sales], indent=2)


def make_pending_sales_df(
    spark: SparkSession, sales: list[tuple] = TABLE_SALES
) -> DataFrame:
    """Build a DataFrame of unpublished sales whose event times increase by one second per row."""
    rows = [
        dict(zip(("sale_id", "city", "salesman", "amount", "source"), sale))
        for sale in sales
    ]
    for offset_seconds, row in enumerate(rows):
        row.update(
            amount=Decimal(row["amount"]),
            event_time=at(offset_seconds),
            published=False,
        )
    return table(spark, "sales_source", rows)


class Shop:
    """The shop's test sources in a local directory; the feed is read from a `file:` URL."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.inbox = base_dir / "inbox"
        self.feed = base_dir / "feed.json"
        os.mkdir(self.inbox)
        (self.inbox / "workshop.csv").write_bytes(CSV_FILE.encode())
        (self.inbox / "_counter.json").write_text(to_json_array(JSON_SALES))
        self.feed.write_text(to_json_array(FEED_SALES))
        self.outbox = ParquetOutbox.working_copy(
            make_pending_sales_df(spark), str(base_dir / "table")
        )
        self.sources = Sources(
            self.outbox,
            FolderInbox(spark, str(self.inbox)),
            HttpFeed(spark, [self.feed.as_uri()]),
        )
