"""Hospitals that are the same business, linked through shared email addresses or listed values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetsift.functions import locations as L
from vetsift.functions.text import WHITESPACE, strip
from vetsift.operators import details as D
from vetsift.operators.search import location_elements
from vetsift.session import materialise


def hospital_emails(captures: DataFrame) -> DataFrame:
    """Distinct (entry_id, listed_name, email): every mail link of a detail page's contact card,
    without ``mailto:``, cut at the first ``?``, stripped and lower-cased; empty ones dropped."""
    pages = D.detail_pages(captures, dedup=False).filter(D.has_contact())
    emails = F.transform(
        F.col("page")["mail_hrefs"],
        lambda h: F.lower(strip(F.substring_index(F.replace(h, F.lit("mailto:"), F.lit("")), "?", 1))),
    )
    df = pages.select("entry_id", F.col("hospital").alias("listed_name"), F.explode(emails).alias("email"))
    return df.filter(F.col("email") != "").distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph of (node, key) edges, ``node`` being a
    comparable struct: each node gets the smallest node of its component as ``label``.

    Labels flow node -> key -> node, keeping the minimum, and each node then also takes its
    label's own label (pointer jumping), until no label changes; long chains converge in a number
    of rounds that grows with the logarithm of their length. All work is joins and grouped
    minimums (partially aggregated before each shuffle); lineage is cut every round with ``checkpoint()``.
    """
    edges = materialise(edges.toDF("node", "key"))
    labels = materialise(edges.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        key_label = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("offered_label"))
        offered = edges.join(key_label, "key").groupBy("node").agg(F.min("offered_label").alias("offer"))
        step = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("old")
        )
        # pointer jumping: a node also takes its label's own label, so long chains shrink fast
        targets = step.select(F.col("node").alias("label"), F.col("label").alias("label_of_label"))
        new = step.join(targets, "label", "left").select(
            "node", F.least("label", F.coalesce("label_of_label", "label")).alias("label"), "old"
        )
        new = materialise(new.withColumn("moved", F.col("label") < F.col("old")).drop("old"))
        if new.filter("moved").isEmpty():
            return new.select("node", "label")
        labels = new.select("node", "label")


def hospital_entity_clusters(captures: DataFrame) -> DataFrame:
    """Detail-page hospitals grouped into clusters through shared email addresses, each labelled by its smallest member."""
    pairs = hospital_emails(captures)
    edges = pairs.select(F.struct("entry_id", "listed_name").alias("node"), "email")
    labels = connected_labels(edges)
    return labels.select(
        F.col("node.entry_id").alias("entry_id"),
        F.col("node.listed_name").alias("listed_name"),
        F.col("label.entry_id").alias("cluster_entry_id"),
        F.col("label.listed_name").alias("cluster_name"),
    )


RECORD = ["name", "address", "phone"]


def listed_records(captures: DataFrame) -> DataFrame:
    """Distinct (name, address, phone, entry_id) of all listed hospitals. Names and addresses are lower-cased with single spaces,
    phones reduced to digits; an absent value, or one that isn't text, is empty."""
    entries = location_elements(captures).filter(F.coalesce(L.name_is_string("obj") & ~L.is_origin("obj"), F.lit(False)))

    def text(key: str):
        value = F.col("obj")[key]
        return F.when(L.value_type(value) == "string", L.value_text(value)).otherwise(F.lit(""))

    def plain(c):
        return strip(F.regexp_replace(F.lower(c), f"[{WHITESPACE}]+", " "))

    return entries.select(
        plain(text("name")).alias("name"), plain(text("address")).alias("address"),
        F.regexp_replace(text("phone"), "[^0-9]", "").alias("phone"), "entry_id",
    ).distinct()


def match_records(listed: DataFrame) -> DataFrame:
    """Records that mean one hospital, from distinct (name, address, phone, entry_id): two are linked when two of their three values
    are equal and not empty, and links are followed. Each record gets its hospital's smallest record, number of records and
    number of cities."""
    listed = materialise(listed)
    record = F.struct(*RECORD)
    pairs = [(a, b) for i, a in enumerate(RECORD) for b in RECORD[i + 1:]]
    keys = F.array(*[
        F.when((F.col(a) != "") & (F.col(b) != ""), F.struct(F.lit(f"{a} {b}").alias("of"), F.col(a).alias("a"), F.col(b).alias("b")))
        for a, b in pairs
    ])
    nodes = listed.select(*RECORD).distinct()
    edges = nodes.select(record.alias("node"), F.explode(F.array_compact(keys)).alias("key"))
    labels = connected_labels(edges)
    # a record with one value only has no links
    labels = nodes.select(record.alias("node")).join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    labels = materialise(labels)
    cities = listed.select(record.alias("node"), "entry_id").join(labels, "node").groupBy("label").agg(
        F.count_distinct("entry_id").alias("cities")
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("records")).join(cities, "label")
    return labels.join(sizes, "label").select("node.*", *[F.col(f"label.{c}").alias(f"hospital_{c}") for c in RECORD], "records", "cities")
